"""Prices and trading activity read from the ledger: daily bars, the effect of news, month-end values, wash trades.

No price history is kept, so every past price is that of a trade.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import valid_type
from ledgerlake.functions.money import money_from_cents, notional, qty_from_units
from ledgerlake.operators.positions import ordered_events, step
from ledgerlake.schemas import BUY, SELL
from ledgerlake.sources.tables import distinct_ledger


def asset_price_bars(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """Open, high, low, close, volume and average price of every asset and day with trades.

    Trades of equal time are ordered by transaction_id. The average price
    stays between low and high, also where a double would round past them.
    """
    trades = distinct_ledger(
        ledger.where(valid_type() & (F.col("quantity") > 0) & F.col("transaction_date").isNotNull())
        .select("transaction_id", "asset_id", "transaction_date", "quantity", "price_per_unit"), distinct)
    when, price = F.struct("transaction_date", "transaction_id"), F.col("price_per_unit")
    bars = trades.groupBy("asset_id", F.to_date("transaction_date").alias("day")).agg(
        F.min_by(price, when).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, when).alias("close"), F.count("*").alias("n_trades"),
        F.sum("quantity").cast("decimal(38,4)").alias("volume"), F.sum(notional()).cast("decimal(38,6)").alias("notional"))
    mean = F.col("notional").cast("double") / F.col("volume").cast("double")
    return bars.withColumn("vwap", F.greatest(F.col("low").cast("double"), F.least(F.col("high").cast("double"), mean)))


def news_trade_impact(news: DataFrame, links: DataFrame, ledger: DataFrame, days: int = 1,
                      distinct: bool = False) -> DataFrame:
    """Trades and notional of an asset in the `days` before and after each story about it.

    Time is cut into spans of `days`. A story asks how much was traded before
    its own time of the span, of the span before and of the span after; running
    sums within a span answer, so trades are never paired with stories and a
    busy asset is spread over its spans. A link stored twice counts once.
    """
    shift = F.make_dt_interval(F.col("span") * days)
    asked = (links.select("news_id", "asset_id").distinct().join(news.select("news_id", "published_at"), "news_id")
             .where(F.col("published_at").isNotNull())
             .withColumn("span", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
             .select("asset_id", (F.col("published_at") + shift).alias("time"), F.lit(0).alias("trade"),
                     F.lit(None).cast("decimal(31,6)").alias("amount"), "news_id", "span"))
    traded = distinct_ledger(ledger.where(F.col("transaction_date").isNotNull())
                             .select("transaction_id", "asset_id", "transaction_date", notional().alias("amount")), distinct)
    events = asked.unionByName(traded.select("asset_id", F.col("transaction_date").alias("time"), F.lit(1).alias("trade"),
                                             "amount"), allowMissingColumns=True)
    span = Window.partitionBy("asset_id", F.floor(F.unix_date(F.to_date("time")) / days))
    so_far = span.orderBy("time", "trade").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def within(before: dict[int, Column]) -> Column:
        return F.sum(F.coalesce(*(F.when(F.col("span") == at, amount) for at, amount in before.items()), F.lit(0)))

    known = events.select("*", F.sum("trade").over(so_far).alias("n"), F.sum("trade").over(span).alias("n_all"),
                          F.coalesce(F.sum("amount").over(so_far), F.lit(0)).alias("v"),
                          F.coalesce(F.sum("amount").over(span), F.lit(0)).alias("v_all")).where("trade = 0")
    n, v, n_left, v_left = F.col("n"), F.col("v"), F.col("n_all") - F.col("n"), F.col("v_all") - F.col("v")
    return known.groupBy("news_id", "asset_id").agg(
        within({-1: n_left, 0: n}).alias("n_before"), within({-1: v_left, 0: v}).cast("decimal(38,6)").alias("volume_before"),
        within({0: n_left, 1: n}).alias("n_after"), within({0: v_left, 1: v}).cast("decimal(38,6)").alias("volume_after"))


def wash_trades(ledger: DataFrame, portfolios: DataFrame, days: int = 1) -> DataFrame:
    """Purchases and sales of one asset in two portfolios of the same user, less than `days` apart.

    Time is cut into spans of `days`, so a pair lies in one span or in two
    neighbours. The spans where one portfolio buys what another of its owner
    sells are found first, and only their trades are paired: a busy portfolio's
    trades are never compared with each other. A trade stored twice counts once.
    """
    trades = ledger.where(valid_type() & (F.col("quantity") > 0) & F.col("transaction_date").isNotNull()).select(
        "portfolio_id", "asset_id", "type_id", "transaction_id", "quantity", F.col("transaction_date").alias("time"),
        F.floor(F.unix_date(F.to_date("transaction_date")) / days).alias("span"))
    active = (trades.select("portfolio_id", "asset_id", "type_id", "span").distinct()
              .join(portfolios.select("portfolio_id", "user_id"), "portfolio_id"))
    near = F.explode(F.array(F.col("span") - 1, F.col("span"), F.col("span") + 1))
    buyers = active.where(F.col("type_id") == BUY).select(
        "user_id", "asset_id", F.col("portfolio_id").alias("buyer"), F.col("span").alias("bought"), near.alias("sold"))
    sellers = active.where(F.col("type_id") == SELL).select(
        "user_id", "asset_id", F.col("portfolio_id").alias("seller"), F.col("span").alias("sold"))
    meetings = buyers.join(sellers, ["user_id", "asset_id", "sold"]).where("buyer <> seller")

    def side(type_id: int, who: str, span: str, name: str) -> DataFrame:
        return trades.where(F.col("type_id") == type_id).select(
            F.col("portfolio_id").alias(who), "asset_id", F.col("span").alias(span), F.col("transaction_id").alias(f"{name}_id"),
            F.col("time").alias(f"{name}_time"), F.col("quantity").alias(f"{name}_quantity"))

    within = F.make_dt_interval(F.lit(days))
    return (meetings.join(side(BUY, "buyer", "bought", "buy"), ["buyer", "asset_id", "bought"])
            .join(side(SELL, "seller", "sold", "sell"), ["seller", "asset_id", "sold"])
            .where((F.col("buy_time") < F.col("sell_time") + within) & (F.col("sell_time") < F.col("buy_time") + within))
            .select("user_id", "asset_id", "buy_id", "sell_id", F.least("buy_quantity", "sell_quantity").alias("quantity"))
            .dropDuplicates(["buy_id", "sell_id"]))


def _month_number(day: Column, first: date) -> Column:
    """Months from `first` to a day's month; earlier days count in month 0."""
    return F.greatest(F.lit(0), (F.year(day) - first.year) * 12 + F.month(day) - first.month)


def _fold_months(batches: Iterator[pd.DataFrame], months: int) -> Iterator[pd.DataFrame]:
    """Positions at every month's end, from events sorted by key, kind and transaction_id.

    A trade changes its own month's end and all later ones. Months in a row
    with the same history share one state, so a trade in date order takes one
    step and only a back-dated one takes more.
    """
    columns = ["portfolio_id", "asset_id", "first", "last", "q", "a"]
    key, last_tx, spans, rows = None, None, [], []   # spans: [first month, held, quantity, average]

    def close():
        ends = [span[0] - 1 for span in spans[1:]] + [months - 1]
        rows.extend((*key, first, end, q, a) for (first, held, q, a), end in zip(spans, ends, strict=True) if held)

    for batch in batches:
        events = (batch[name].tolist() for name in ("portfolio_id", "asset_id", "kind", "transaction_id", "type_id", "q", "p", "month"))
        for portfolio, asset, kind, tx, type_id, q, p, month in zip(*events, strict=True):
            if (portfolio, asset) != key:
                if key:
                    close()
                key, last_tx, spans = (portfolio, asset), None, [[0, False, 0, 0]]
                if kind == 0:
                    spans = [[0, True, q, p]]
            if kind == 0 or tx == last_tx:
                continue
            last_tx = tx
            at = next(place for place in range(len(spans) - 1, -1, -1) if spans[place][0] <= month)
            if spans[at][0] < month:
                at += 1
                spans.insert(at, [month, *spans[at - 1][1:]])
            for span in spans[at:]:
                span[1:] = step(*span[1:], type_id, q, p)[:3]
        if len(rows) >= 8192:
            yield pd.DataFrame(rows, columns=columns)
            rows.clear()
    if key:
        close()
    yield pd.DataFrame(rows, columns=columns)


def portfolio_value_history(holdings: DataFrame, ledger: DataFrame, portfolios: DataFrame,
                            first: date, months: int) -> DataFrame:
    """What every portfolio held, cost and was worth at the end of each of `months` months.

    Only trades dated up to a month's end count for it, in transaction_id
    order. Positions are valued at their asset's latest traded price by then
    or, before its first trade, at their average cost.
    """
    number = _month_number(F.to_date("transaction_date"), first)
    trades = (ledger.where(valid_type() & (F.col("quantity") > 0) & F.col("transaction_date").isNotNull())
              .withColumn("month", number).where(F.col("month") < months))
    held = ordered_events(trades, holdings, "month").mapInPandas(
        lambda batches: _fold_months(batches, months),
        "portfolio_id long, asset_id long, first int, last int, q long, a long")
    held = held.select("portfolio_id", "asset_id", F.explode(F.sequence("first", "last")).alias("month"),
                       qty_from_units(F.col("q")).alias("quantity"), money_from_cents(F.col("a")).alias("cost"))

    every = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month")
    last = trades.groupBy("asset_id", "month").agg(
        F.max_by("price_per_unit", F.struct("transaction_date", "transaction_id")).alias("traded"))
    so_far = Window.partitionBy("asset_id").orderBy("month")   # one row for each month
    prices = last.select("asset_id").distinct().select("asset_id", every).join(last, ["asset_id", "month"], "left").select(
        "asset_id", "month", F.last("traded", ignorenulls=True).over(so_far).alias("price"))

    # Prices are few beside positions: tasks look them up instead of sorting all month-end positions.
    worth = (held.join(prices.hint("shuffle_hash"), ["asset_id", "month"], "left").groupBy("portfolio_id", "month")
             .agg(F.count("*").alias("n"), F.sum(notional("quantity", "cost")).alias("cost_basis"),
                  F.sum(notional("quantity", F.coalesce("price", "cost"))).alias("market_value")))
    exact = {name: F.coalesce(F.col(name), F.lit(0)).cast("decimal(38,6)") for name in ("cost_basis", "market_value")}
    return portfolios.select("portfolio_id", every).join(worth, ["portfolio_id", "month"], "left").select(
        "portfolio_id", F.add_months(F.lit(first), F.col("month")).alias("month"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_positions"), *(value.alias(name) for name, value in exact.items()))


ASSET_PRICE_BARS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ledger
           WHERE quantity > 0 AND type_id IN (1, 2) AND transaction_date IS NOT NULL)
SELECT asset_id, CAST(transaction_date AS DATE) AS day,
       first(price_per_unit ORDER BY transaction_date, transaction_id) AS open,
       max(price_per_unit) AS high, min(price_per_unit) AS low,
       last(price_per_unit ORDER BY transaction_date, transaction_id) AS close,
       count(*) AS n_trades, sum(quantity) AS volume,
       sum(CAST(quantity AS DECIMAL(38,4)) * price_per_unit) AS notional,
       CAST(sum(CAST(quantity AS DECIMAL(38,4)) * price_per_unit) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS vwap
FROM t GROUP BY ALL
"""

NEWS_TRADE_IMPACT_SQL = """
WITH t AS (SELECT DISTINCT * FROM trade_ledger WHERE transaction_date IS NOT NULL),
s AS (SELECT l.news_id, l.asset_id, n.published_at AS p
      FROM (SELECT DISTINCT news_id, asset_id FROM market_news_assets) l JOIN market_news n USING (news_id) WHERE n.published_at IS NOT NULL),
j AS (SELECT s.news_id, s.asset_id, t.transaction_date < s.p AS before, t.transaction_id,
             CAST(t.quantity AS DECIMAL(38,4)) * t.price_per_unit AS v
      FROM s LEFT JOIN t ON t.asset_id = s.asset_id AND t.transaction_date >= s.p - INTERVAL 1 DAY
                        AND t.transaction_date < s.p + INTERVAL 1 DAY)
SELECT news_id, asset_id, count(transaction_id) FILTER (before) AS n_before,
       coalesce(sum(v) FILTER (before), 0) AS volume_before,
       count(transaction_id) FILTER (NOT before) AS n_after,
       coalesce(sum(v) FILTER (NOT before), 0) AS volume_after
FROM j GROUP BY ALL
"""

WASH_TRADES_SQL = """
WITH t AS (SELECT DISTINCT l.*, p.user_id FROM trade_ledger l JOIN portfolios p USING (portfolio_id)
           WHERE quantity > 0 AND transaction_date IS NOT NULL)
SELECT b.user_id, b.asset_id, b.transaction_id AS buy_id, s.transaction_id AS sell_id, least(b.quantity, s.quantity) AS quantity
FROM t b JOIN t s ON b.user_id = s.user_id AND b.asset_id = s.asset_id AND b.portfolio_id <> s.portfolio_id
WHERE b.type_id = 1 AND s.type_id = 2 AND b.transaction_date < s.transaction_date + INTERVAL 24 HOUR
  AND s.transaction_date < b.transaction_date + INTERVAL 24 HOUR
"""
