"""Concentration risk, value at risk, portfolio rankings and price scenarios."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import exceeds_fraction, notional, ratio, to_cents
from ledgerlake.functions.text import ci_ai
from ledgerlake.functions.times import at
from ledgerlake.operators.market import asset_price_bars
from ledgerlake.operators.ranking import rank_desc
from ledgerlake.operators.valuation import portfolio_market_value, priced_holdings
from ledgerlake.session import ensure_checkpoint_dir

CONCENTRATION_THRESHOLD = "0.40"
MOVES_AT_ONCE = 2_000_000   # price moves sent to every executor together, some 32 MB

# Named market scenarios: price multiplier, and the asset type it is limited
# to (None for every asset). Unknown names change nothing.
SCENARIOS = {
    "BLACK_SWAN": ("0.85", None),
    "TECH_BOOM": ("1.20", "EQUITY"),
    "RECOVERY": ("1.05", None),
}


def _concentration(rows: DataFrame, total: str, threshold: str) -> DataFrame:
    return (rows
            .withColumn("concentration_pct", ratio(F.col("position_value"), F.col(total)))
            .withColumn("risk_profile",
                        F.when((F.col(total) > 0)
                               & exceeds_fraction(F.col("position_value"), F.col(total), threshold),
                               "CRITICAL").otherwise("STABLE")))


def concentration_risk(holdings: DataFrame, assets: DataFrame, portfolios: DataFrame,
                       users: DataFrame, threshold: str = CONCENTRATION_THRESHOLD,
                       basis: str = "live") -> DataFrame:
    """Each position's share of its portfolio's value.

    ``basis='live'`` divides by the portfolio's value at current prices
    (rounded to cents); ``basis='stored'`` by its cached ``total_value``.
    CRITICAL strictly above ``threshold`` (a fraction), compared exactly;
    a portfolio worth 0 (or with no stored value) gives a null share and
    STABLE. The per-portfolio total is a window over at most one row per
    asset.
    """
    priced = priced_holdings(holdings, assets)
    if basis == "stored":
        priced = priced.join(portfolios.select("portfolio_id", F.col("total_value").alias("_total")),
                             "portfolio_id")
    else:
        w = Window.partitionBy("portfolio_id")
        priced = priced.withColumn("_total", to_cents(F.sum("position_value").over(w)))
    owners = (portfolios.select("portfolio_id", "user_id", F.col("name").alias("portfolio"))
              .join(users.select("user_id", "username"), "user_id"))
    return (_concentration(priced.join(owners, "portfolio_id"), "_total", threshold)
            .select("portfolio_id", "asset_id", "username", "portfolio",
                    F.col("symbol").alias("asset"), "quantity", "position_value",
                    "concentration_pct", "risk_profile"))


def price_shock(assets: DataFrame, scenario: str, as_of: datetime) -> DataFrame:
    """Reprice assets under a named scenario; stamp rows whose price changed."""
    factor, only_type = SCENARIOS.get(scenario, (None, None))
    if factor is None:
        return assets
    shocked = to_cents(F.col("current_price") * F.lit(Decimal(factor)))
    if only_type is not None:
        shocked = F.when(ci_ai("asset_type") == F.lit(only_type), shocked).otherwise(F.col("current_price"))
    return (assets.withColumn("_new", shocked)
            .withColumn("last_updated",
                        F.when(F.col("_new") != F.col("current_price"),
                               at(as_of)).otherwise(F.col("last_updated")))
            .withColumn("current_price", F.col("_new")).drop("_new"))


def shocked_concentration(holdings: DataFrame, shocked_assets: DataFrame,
                          portfolios: DataFrame, users: DataFrame,
                          threshold: str = CONCENTRATION_THRESHOLD) -> DataFrame:
    """Concentration of every owned position at already shocked prices.

    The portfolio total here sums only positions whose asset, portfolio and
    owner all exist.
    """
    owned = (portfolios.select("portfolio_id", "user_id")
             .join(users.select("user_id"), "user_id", "left_semi"))
    rows = (holdings.join(shocked_assets.select("asset_id", "current_price"), "asset_id")
            .join(owned, "portfolio_id", "left_semi")
            .withColumn("position_value", notional("quantity", "current_price")))
    w = Window.partitionBy("portfolio_id")
    rows = rows.withColumn("_total", to_cents(F.sum("position_value").over(w)))
    return (_concentration(rows, "_total", threshold)
            .select("portfolio_id", "asset_id", "position_value", "concentration_pct",
                    "risk_profile"))


def price_moves(ledger: DataFrame, first: date, last: date) -> DataFrame:
    """`(asset_id, moves)`: the days from `first` to `last` on which an asset's close changed, and by what fraction.

    A day without trades keeps the latest close, so only days with trades can
    move. A first close, or one after a close of 0, is no move.
    """
    traded = ledger.where((F.col("transaction_date") >= F.lit(first)) & (F.col("transaction_date") < F.lit(last + timedelta(days=1))))
    before = F.lag("close").over(Window.partitionBy("asset_id").orderBy("day"))
    moves = asset_price_bars(traded).select("asset_id", "day", (ratio(F.col("close"), before) - 1).alias("move"))
    return moves.where("move <> 0").groupBy("asset_id").agg(F.collect_list(F.struct("day", "move")).alias("moves"))


def value_at_risk(positions: DataFrame, moves: DataFrame, assets: DataFrame, portfolios: DataFrame,
                  days: int, tail_percent: int = 1, moves_at_once: int = MOVES_AT_ONCE) -> DataFrame:
    """What every portfolio can lose in a day, from its positions under each of `days` past price moves.

    `var_99` is the loss that at most `tail_percent` of the days exceed, and
    `expected_shortfall` the mean loss of the days from there on. The price
    moves are sent to the positions, as many days at a time as hold
    `moves_at_once` moves. Each task adds up the gains of some portfolios and
    keeps only the lowest, so the gains of all days are never stored or moved.
    """
    ensure_checkpoint_dir(positions.sparkSession)
    n = days * tail_percent // 100 + 1
    worth = (positions.join(assets.select("asset_id", "current_price"), "asset_id")
             .select("portfolio_id", "asset_id", notional("quantity", "current_price").alias("worth")).checkpoint())
    held, tails = worth.count(), []
    for first, last in _spans_of_days(moves, moves_at_once):
        some = moves.select("asset_id", F.filter("moves", lambda move: move.day.between(F.lit(first), F.lit(last))).alias("moves"))
        tasks = held * ((last - first).days + 1) // moves_at_once + 1   # no task adds up more gains than it can hold in memory
        gains = (worth.repartition(tasks, "portfolio_id").join(F.broadcast(some.where(F.size("moves") > 0)), "asset_id")
                 .select("portfolio_id", "worth", F.explode("moves").alias("on")).groupBy("portfolio_id", F.col("on.day").alias("day"))
                 .agg(F.sum(F.col("worth").cast("double") * F.col("on.move")).alias("gain")))
        tails.append(gains.groupBy("portfolio_id").agg(
            F.count("*").alias("moved"), F.slice(F.sort_array(F.collect_list("gain")), 1, n).alias("lowest")).checkpoint())
    values = worth.groupBy("portfolio_id").agg(F.sum("worth").alias("market_value"), F.lit(0).cast("long").alias("moved"),
                                               F.array().cast("array<double>").alias("lowest"))
    unmoved = F.array_repeat(F.lit(0.0), F.least(F.lit(n), F.lit(days) - F.sum("moved")).cast("int"))   # on the other days nothing moved
    lowest = F.slice(F.sort_array(F.concat(F.flatten(F.collect_list("lowest")), unmoved)), 1, n)
    found = (reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), tails, values)
             .groupBy("portfolio_id").agg(F.max("market_value").alias("market_value"), lowest.alias("lowest")))
    loss = 0.0 - F.element_at("lowest", n)
    mean_loss = 0.0 - F.aggregate("lowest", F.lit(0.0), lambda total, gain: total + gain) / n
    return portfolios.select("portfolio_id").join(found, "portfolio_id", "left").select(
        "portfolio_id", F.coalesce("market_value", F.lit(0)).cast("decimal(38,6)").alias("market_value"),
        F.coalesce(loss, F.lit(0.0)).alias("var_99"),
        F.coalesce(F.greatest(loss, mean_loss), F.lit(0.0)).alias("expected_shortfall"))


def _spans_of_days(moves: DataFrame, most: int) -> list[tuple[date, date]]:
    """First and last days of spans with at most `most` moves each; a day is never cut."""
    spans, held = [], 0
    for day, count in sorted(moves.select(F.explode("moves.day").alias("day")).groupBy("day").count().collect()):
        if spans and held + count <= most:
            spans[-1], held = (spans[-1][0], day), held + count
        else:
            spans.append((day, day))
            held = count
    return spans


def portfolio_values_with_owner(portfolios: DataFrame, holdings: DataFrame,
                                assets: DataFrame, users: DataFrame) -> DataFrame:
    return (portfolio_market_value(portfolios, holdings, assets)
            .join(users.select("user_id", "username"), "user_id"))


def portfolio_rankings(portfolios: DataFrame, users: DataFrame, holdings: DataFrame,
                       assets: DataFrame) -> DataFrame:
    """Global RANK and per-owner DENSE_RANK of portfolios by market value.

    Both ranks count over value buckets rather than ordering a whole
    partition, so they scale with the number of portfolios, and an owner
    with a great many portfolios is split across buckets too.
    """
    values = portfolio_values_with_owner(portfolios, holdings, assets, users)
    ranked = rank_desc(values, "total_value", "global_rank")
    ranked = rank_desc(ranked, "total_value", "user_internal_rank", by=["user_id"], dense=True)
    return ranked.select(
        "portfolio_id", "username", F.col("name").alias("portfolio_name"), "total_value",
        "global_rank", "user_internal_rank")


def leaderboard(portfolios: DataFrame, users: DataFrame, holdings: DataFrame,
                assets: DataFrame, n: int = 15) -> DataFrame:
    """The n most valuable portfolios, one row per portfolio.

    A value above any of the first n belongs to the first n itself, so the
    global rank of these rows is exact when computed over them alone.
    """
    values = portfolio_values_with_owner(portfolios, holdings, assets, users)
    top = values.orderBy(F.col("total_value").desc(), "portfolio_id").limit(n)
    w = Window.orderBy(F.col("total_value").desc(), "portfolio_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "portfolio_id", "username",
        F.col("name").alias("portfolio_name"), "total_value",
        F.rank().over(Window.orderBy(F.col("total_value").desc())).cast("int").alias("global_rank"))


CONCENTRATION_RISK_SQL = """
WITH pos AS (
  SELECT h.portfolio_id, h.asset_id, h.quantity, a.symbol,
         CAST(CAST(h.quantity AS DECIMAL(38,4)) * a.current_price AS DECIMAL(31,6)) AS position_value
  FROM holdings h JOIN assets a ON a.asset_id = h.asset_id),
tot AS (SELECT portfolio_id, CAST(ROUND(SUM(position_value), 2) AS DECIMAL(15,2)) AS total
        FROM pos GROUP BY portfolio_id)
SELECT pos.portfolio_id, pos.asset_id, u.username, p.name AS portfolio, pos.symbol AS asset,
       pos.quantity, pos.position_value,
       CASE WHEN tot.total = 0 THEN NULL
            ELSE CAST(pos.position_value AS DOUBLE) / CAST(tot.total AS DOUBLE) END AS concentration_pct,
       CASE WHEN tot.total > 0 AND pos.position_value > 0.40 * tot.total THEN 'CRITICAL'
            ELSE 'STABLE' END AS risk_profile
FROM pos JOIN tot ON tot.portfolio_id = pos.portfolio_id
JOIN portfolios p ON p.portfolio_id = pos.portfolio_id
JOIN users u ON u.user_id = p.user_id
"""

VALUED_WITH_OWNER_CTE = """
live AS (
  SELECT h.portfolio_id,
         CAST(ROUND(SUM(CAST(h.quantity AS DECIMAL(38,4)) * a.current_price), 2) AS DECIMAL(15,2)) AS v
  FROM holdings h JOIN assets a ON a.asset_id = h.asset_id GROUP BY h.portfolio_id),
valued AS (
  SELECT p.portfolio_id, p.user_id, u.username, p.name AS portfolio_name,
         COALESCE(l.v, CAST(0 AS DECIMAL(15,2))) AS total_value
  FROM portfolios p JOIN users u ON u.user_id = p.user_id
  LEFT JOIN live l ON l.portfolio_id = p.portfolio_id)
"""

PORTFOLIO_RANKINGS_SQL = "WITH " + VALUED_WITH_OWNER_CTE + """
SELECT portfolio_id, username, portfolio_name, total_value,
       CAST(RANK() OVER (ORDER BY total_value DESC) AS INTEGER) AS global_rank,
       CAST(DENSE_RANK() OVER (PARTITION BY user_id ORDER BY total_value DESC) AS INTEGER)
         AS user_internal_rank
FROM valued
"""

LEADERBOARD_SQL = "WITH " + VALUED_WITH_OWNER_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_value DESC, portfolio_id) AS INTEGER) AS position,
       portfolio_id, username, portfolio_name, total_value, CAST(global_rank AS INTEGER) AS global_rank
FROM (SELECT *, RANK() OVER (ORDER BY total_value DESC) AS global_rank FROM valued) t
ORDER BY total_value DESC, portfolio_id LIMIT 15
"""

PRICE_SHOCK_TECH_BOOM_SQL = """
SELECT asset_id,
       CASE WHEN lower(strip_accents(asset_type)) = 'equity'
            THEN CAST(ROUND(current_price * 1.20, 2) AS DECIMAL(15,2)) ELSE current_price END
         AS current_price,
       CASE WHEN lower(strip_accents(asset_type)) = 'equity'
                 AND CAST(ROUND(current_price * 1.20, 2) AS DECIMAL(15,2)) <> current_price
            THEN TIMESTAMP '2026-01-01 00:00:00' ELSE last_updated END AS last_updated
FROM assets
"""

ORACLE_REPRICING_SQL = """
WITH shocked AS (
  SELECT asset_id,
         CASE WHEN lower(strip_accents(asset_type)) = 'equity'
              THEN CAST(ROUND(current_price * 1.20, 2) AS DECIMAL(15,2)) ELSE current_price END AS price
  FROM assets),
pos AS (
  SELECT h.portfolio_id, h.asset_id,
         CAST(CAST(h.quantity AS DECIMAL(38,4)) * s.price AS DECIMAL(31,6)) AS position_value
  FROM holdings h JOIN shocked s ON s.asset_id = h.asset_id
  JOIN portfolios p ON p.portfolio_id = h.portfolio_id
  JOIN users u ON u.user_id = p.user_id),
tot AS (SELECT portfolio_id, CAST(ROUND(SUM(position_value), 2) AS DECIMAL(15,2)) AS total
        FROM pos GROUP BY portfolio_id)
SELECT pos.portfolio_id, pos.asset_id, pos.position_value,
       CASE WHEN tot.total = 0 THEN NULL
            ELSE CAST(pos.position_value AS DOUBLE) / CAST(tot.total AS DOUBLE) END AS concentration_pct,
       CASE WHEN tot.total > 0 AND pos.position_value > 0.40 * tot.total THEN 'CRITICAL'
            ELSE 'STABLE' END AS risk_profile
FROM pos JOIN tot ON tot.portfolio_id = pos.portfolio_id
"""
