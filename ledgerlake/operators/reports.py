"""Ledger, request, user, news and asset reports.

Newest-first lists over the ledger rank with ``dense_rank`` on
(date, transaction_id): identical repeated rows share a rank, so the first
n ranks are exactly the n newest distinct trades and Spark can cut every
partition to its own first n ranks before any shuffle. Only those few rows
are then de-duplicated.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import role_name, status_name, type_name, valid_role, valid_status, valid_type
from ledgerlake.functions.money import notional
from ledgerlake.functions.text import ci_ai
from ledgerlake.functions.times import at
from ledgerlake.schemas import PENDING, USER_ROLE
from ledgerlake.sources.tables import distinct_ledger

HIGH_VALUE_THRESHOLD = 1_000_000


def _newest_trades() -> list[F.Column]:
    return [F.col("transaction_date").desc_nulls_last(), F.col("transaction_id").desc()]


def _origin() -> F.Column:
    return F.when(F.col("request_id").isNotNull(),
                  F.concat(F.lit("REQ_"), F.col("request_id").cast("string"))
                  ).otherwise(F.lit("LEGACY_RESTORED"))


def high_value_trades(ledger: DataFrame, portfolios: DataFrame, users: DataFrame,
                      threshold: int = HIGH_VALUE_THRESHOLD, distinct: bool = False) -> DataFrame:
    """Trades of either side whose notional is strictly above the threshold.

    ``distinct=True`` declares the ledger free of repeated rows (as a
    ledger store is), which saves the de-duplication shuffle; the same flag
    exists on every ledger report.
    """
    big = (ledger.where(valid_type())
           .withColumn("notional", notional())
           .where(F.col("notional") > F.lit(Decimal(threshold))))
    owners = (portfolios.select("portfolio_id", "user_id")
              .join(users.select("user_id", "username"), "user_id"))
    return (distinct_ledger(big, distinct).join(owners, "portfolio_id")
            .select("transaction_id", "username", type_name().alias("transaction_type"),
                    "quantity", "price_per_unit", "notional", "transaction_date")
            .orderBy(*_newest_trades()))


def top_assets_by_volume(ledger: DataFrame, assets: DataFrame, distinct: bool = False) -> DataFrame:
    """Gross notional per asset, buys and sells both adding, ranked."""
    trades = distinct_ledger(ledger.select("transaction_id", "asset_id",
                                           notional().alias("notional")), distinct)
    vol = trades.groupBy("asset_id").agg(F.sum("notional").cast("decimal(38,6)").alias("vol"))
    w = Window.orderBy(F.col("vol").desc(), "asset_id")   # at most one row per asset
    return (vol.join(assets.select("asset_id", "symbol"), "asset_id")
            .select("asset_id", "symbol", "vol", F.row_number().over(w).cast("int").alias("rank")))


def daily_volume(ledger: DataFrame, n: int = 14, distinct: bool = False) -> DataFrame:
    """Gross notional on each of the n latest dates that have trades.

    The dates are found first, so only their trades are shuffled.
    """
    dated = ledger.where(F.col("transaction_date").isNotNull()).withColumn("day", F.to_date("transaction_date"))
    latest = dated.select("day").distinct().orderBy(F.col("day").desc()).limit(n)
    trades = distinct_ledger(dated.select("transaction_id", "day", notional().alias("notional"))
                             .join(latest, "day", "left_semi"), distinct)
    return (trades.groupBy("day").agg(F.sum("notional").cast("decimal(38,6)").alias("day_vol"))
            .orderBy(F.col("day").desc()).limit(n))


def stagnant_portfolios(portfolios: DataFrame, users: DataFrame, ledger: DataFrame,
                        as_of: datetime, days: int = 30) -> DataFrame:
    """Portfolios with no trade strictly after ``as_of - days``.

    The date filter reaches the Parquet scan, so only recent ledger rows are
    read; the anti join keeps never-traded portfolios.
    """
    since = as_of - timedelta(days=days)
    active = (ledger.where(F.col("transaction_date") > at(since))
              .select("portfolio_id").distinct())
    return (portfolios.select("portfolio_id", "user_id", F.col("name").alias("p_name"))
            .join(active, "portfolio_id", "left_anti")
            .join(users.select("user_id", "username"), "user_id")
            .select("portfolio_id", "username", "p_name"))


def _named_trades(ledger: DataFrame, portfolios: DataFrame, assets: DataFrame) -> DataFrame:
    return (ledger.where(valid_type())
            .join(portfolios.select("portfolio_id", F.col("name").alias("portfolio_name")),
                  "portfolio_id")
            .join(assets.select("asset_id", "symbol"), "asset_id")
            .withColumn("type_name", type_name())
            .withColumn("origin", _origin()))


def ledger_detail(ledger: DataFrame, portfolios: DataFrame, assets: DataFrame,
                  distinct: bool = False) -> DataFrame:
    """Every distinct trade with portfolio name, symbol, side and origin."""
    return (_named_trades(distinct_ledger(ledger, distinct), portfolios, assets)
            .select("transaction_id", "request_id", "portfolio_name", "symbol", "type_name",
                    "quantity", "price_per_unit", "transaction_date", "origin"))


def _known_trades(ledger: DataFrame, portfolios: DataFrame, assets: DataFrame) -> DataFrame:
    """Trades with a side, a portfolio and an asset.

    What the ledger names in vain is looked for among its distinct ids. These
    are few, so leaving them out shuffles no trades.
    """
    trades = ledger.where(valid_type())
    for parent, key in ((portfolios, "portfolio_id"), (assets, "asset_id")):
        unknown = trades.select(key).where(F.col(key).isNotNull()).distinct().join(parent.select(key), key, "left_anti").persist()
        unknown.count()   # the planner broadcasts it by its measured size
        trades = trades.where(F.col(key).isNotNull()).join(unknown, key, "left_anti")
    return trades


def _page_span(trades: DataFrame, first: int, last: int, minutes: int, distinct: bool) -> tuple[DataFrame, int]:
    """The trades of those spans of ``minutes`` that hold positions ``first`` + 1 to ``last``, and how many are newer."""
    when = F.col("transaction_date")
    minute = F.unix_date(F.to_date(when)).cast("long") * 1440 + F.hour(when) * 60 + F.minute(when)
    n = F.count("*") if distinct else F.count_distinct("transaction_id")
    counts = trades.groupBy(F.floor(minute / minutes).alias("span")).agg(n.alias("n")).collect()
    newer, spans, skipped = 0, [], 0
    for row in sorted(counts, key=lambda row: (row.span is None, -(row.span or 0))):
        if newer < last and newer + row.n > first:
            spans.append(row.span)
        elif newer + row.n <= first:
            skipped += row.n
        newer += row.n
    wanted = when.isNull() if None in spans else F.lit(False)
    dated = [span for span in spans if span is not None]
    if dated:
        start, end = (datetime(1970, 1, 1) + timedelta(minutes=span * minutes) for span in (min(dated), max(dated) + 1))
        wanted = wanted | ((when >= at(start)) & (when < at(end)))
    return trades.where(wanted), skipped


def ledger_page(ledger: DataFrame, portfolios: DataFrame, assets: DataFrame,
                page: int = 1, per_page: int = 50, distinct: bool = False) -> DataFrame:
    """One page of the denormalised ledger, newest first.

    Counts by day tell on which days the page lies, and counts by minute
    where on them, so only the trades of a few minutes are sorted and only
    the page's own are joined, whatever the page.
    """
    first, last = (page - 1) * per_page, page * per_page
    trades, newer = _known_trades(ledger, portfolios, assets), 0
    for minutes in (1440, 1):
        trades, skipped = _page_span(trades, first - newer, last - newer, minutes, distinct)
        newer += skipped
    w = Window.orderBy(*_newest_trades())
    rows = (distinct_ledger(trades, distinct).orderBy(*_newest_trades()).limit(last - newer)
            .withColumn("position", F.lit(newer) + F.row_number().over(w))
            .where(F.col("position") > first))
    return (_named_trades(rows, portfolios, assets).orderBy("position")
            .select(F.col("position").cast("long").alias("position"), "transaction_id", "portfolio_name", "symbol", "type_name",
                    "quantity", "price_per_unit", "transaction_date", "origin"))


def page_counts_of(df: DataFrame, per_page: int, key: str | None = None) -> DataFrame:
    """Row count (distinct ``key`` values when given) and pages of ``per_page``."""
    count = F.count_distinct(key) if key else F.count(F.lit(1))
    return (df.agg(count.cast("long").alias("total"))
            .select("total", F.floor((F.col("total") + per_page - 1) / per_page)
                    .cast("long").alias("total_pages")))


def page_counts(ledger: DataFrame, portfolios: DataFrame, assets: DataFrame,
                per_page: int = 50) -> DataFrame:
    """Number of distinct ledger trades shown and the pages they fill."""
    trades = (ledger.where(valid_type()).select("transaction_id", "portfolio_id", "asset_id")
              .join(portfolios.select("portfolio_id"), "portfolio_id", "left_semi")
              .join(assets.select("asset_id"), "asset_id", "left_semi"))
    return page_counts_of(trades, per_page, key="transaction_id")


def pending_requests(requests: DataFrame, users: DataFrame, assets: DataFrame) -> DataFrame:
    """The approval queue with requester, symbol, side and status names."""
    return (requests.where((F.col("status_id") == PENDING) & valid_type())
            .join(users.select("user_id", F.col("username").alias("operative_name")), "user_id")
            .join(assets.select("asset_id", "symbol"), "asset_id")
            .select("request_id", "user_id", "portfolio_id", "asset_id", "quantity",
                    "requested_price", "created_at", "operative_name", "symbol",
                    type_name().alias("type_name"), status_name().alias("status_name")))


def recent_requests(requests: DataFrame, assets: DataFrame, n: int = 10) -> DataFrame:
    """Each user's n newest requests in any status."""
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_last(),
                                              F.col("request_id").desc())
    return (requests.where(valid_type() & valid_status())
            .join(assets.select("asset_id", "symbol"), "asset_id")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int"), "request_id", "symbol",
                    type_name().alias("transaction_type"), status_name().alias("status")))


def recent_transactions(ledger: DataFrame, portfolios: DataFrame, assets: DataFrame,
                        n: int = 10) -> DataFrame:
    """Each user's n newest distinct trades across their portfolios."""
    w = Window.partitionBy("user_id").orderBy(*_newest_trades())
    head = (ledger.where(valid_type())
            .join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
            .join(assets.select("asset_id", "symbol"), "asset_id")
            .withColumn("_r", F.dense_rank().over(w))
            .where(F.col("_r") <= n)
            .dropDuplicates(["transaction_id"]))
    return head.select("user_id", F.row_number().over(w).cast("int").alias("rank"),
                       "transaction_id", "portfolio_id", "symbol",
                       type_name().alias("transaction_type"), "quantity", "price_per_unit",
                       "transaction_date")


def user_profiles(users: DataFrame, ids: list[int] | None = None,
                  usernames: list[str] | None = None) -> DataFrame:
    """Users with a known role and its name; the password hash is left out.

    ``ids`` or ``usernames`` pick users; usernames compare ignoring case and
    accents, as logins do.
    """
    picked = users.where(valid_role())
    if ids is not None:
        picked = picked.where(F.col("user_id").isin(list(ids)))
    if usernames is not None:
        picked = picked.where(ci_ai("username").isin([F.lit(u) for u in usernames]))
    return picked.select(
        "user_id", "username", "email", role_name().alias("role_name"), "created_at")


def users_page(users: DataFrame, page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of the user directory, newest accounts first."""
    order = [F.col("created_at").desc_nulls_last(), F.col("user_id").desc()]
    rows = (user_profiles(users).orderBy(*order)
            .offset((page - 1) * per_page).limit(per_page))
    w = Window.orderBy(*order)
    return rows.select((F.row_number().over(w) + (page - 1) * per_page).cast("long").alias("position"),
                       "user_id", "username", "email", "role_name", "created_at")


def users_by_role(users: DataFrame) -> DataFrame:
    """User count per known role; roles without users are absent."""
    return (users.where(valid_role()).groupBy("role_id").agg(F.count(F.lit(1)).alias("count"))
            .select(role_name().alias("role"), "count"))


def newest_users(users: DataFrame, n: int = 500, role_id: int = USER_ROLE) -> DataFrame:
    """The n highest user ids within a role, rank 1 for the highest."""
    w = Window.orderBy(F.col("user_id").desc())
    return (users.where(F.col("role_id") == role_id).select("user_id")
            .orderBy(F.col("user_id").desc()).limit(n)
            .select("user_id", F.row_number().over(w).cast("int").alias("rank")))


def newest_user_portfolios(users: DataFrame, portfolios: DataFrame, n: int = 500) -> DataFrame:
    """Portfolios owned by the n newest ordinary users."""
    chosen = newest_users(users, n).select("user_id")
    return (portfolios.join(chosen, "user_id", "left_semi")
            .select("portfolio_id", "user_id"))


def news_with_symbols(news: DataFrame, links: DataFrame, assets: DataFrame) -> DataFrame:
    """Every story with its sorted distinct symbols joined by ', ', or GLOBAL."""
    symbols = (links.join(assets.select("asset_id", "symbol"), "asset_id")
               .groupBy("news_id")
               .agg(F.array_join(F.array_sort(F.collect_set("symbol")), ", ")
                    .alias("related_asset_symbols")))
    return (news.join(symbols, "news_id", "left")
            .select("news_id", "headline", "source", "published_at",
                    F.coalesce("related_asset_symbols", F.lit("GLOBAL"))
                    .alias("related_asset_symbols")))


def latest_news(news: DataFrame, n: int = 5, more: tuple[str, ...] = ()) -> DataFrame:
    """The n newest stories, with the columns of `news` named in `more`."""
    order = [F.col("published_at").desc_nulls_last(), F.col("news_id").desc()]
    return (news.orderBy(*order).limit(n)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                    "news_id", "headline", "source", "published_at", *more))


def recent_audit(audit_logs: DataFrame, n: int = 20) -> DataFrame:
    """The n newest audit entries."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("log_id").desc()]
    return (audit_logs.orderBy(*order).limit(n)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                    "log_id", "action", "timestamp"))


def asset_listing(assets: DataFrame) -> DataFrame:
    """All assets by symbol, ignoring case and accents; ties by asset_id.

    The ordering window runs over the asset dimension, which has a fixed size.
    """
    w = Window.orderBy(ci_ai("symbol"), "asset_id")
    return assets.select(F.row_number().over(w).cast("long").alias("position"), "asset_id",
                         "symbol", "name", "asset_type", "current_price", "last_updated")


def above_mean_assets(assets: DataFrame, n: int = 15) -> DataFrame:
    """The n dearest assets priced strictly above the mean, compared exactly.

    price > sum / count is tested as price x count > sum, in decimals.
    """
    stats = assets.agg(F.sum("current_price").alias("_sum"), F.count(F.lit(1)).alias("_n")).first()
    if not stats["_n"]:
        return assets.select("asset_id", "symbol", "current_price").limit(0)
    return (assets.where(F.col("current_price") * F.lit(int(stats["_n"])) > F.lit(stats["_sum"]))
            .orderBy(F.col("current_price").desc(), "asset_id").limit(n)
            .select("asset_id", "symbol", "current_price"))


def asset_universe(assets: DataFrame, pattern: str = "%.NS") -> DataFrame:
    """Assets whose whole symbol matches a LIKE pattern, ignoring case."""
    return (assets.where(F.col("symbol").ilike(pattern))
            .select("asset_id", "symbol", "current_price"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's name and row count, repeats and nulls included."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Reference SQL (DuckDB) for the reports above, over views named as tables.
DISTINCT_LEDGER_CTE = "dl AS (SELECT DISTINCT * FROM trade_ledger)"

HIGH_VALUE_TRADES_SQL = "WITH " + DISTINCT_LEDGER_CTE + """
SELECT t.transaction_id, u.username,
       CASE t.type_id WHEN 1 THEN 'BUY' ELSE 'SELL' END AS transaction_type,
       t.quantity, t.price_per_unit,
       CAST(CAST(t.quantity AS DECIMAL(38,4)) * t.price_per_unit AS DECIMAL(31,6)) AS notional,
       t.transaction_date
FROM dl t JOIN portfolios p ON p.portfolio_id = t.portfolio_id JOIN users u ON u.user_id = p.user_id
WHERE t.type_id IN (1, 2) AND CAST(t.quantity AS DECIMAL(38,4)) * t.price_per_unit > 1000000
"""

TOP_ASSETS_BY_VOLUME_SQL = "WITH " + DISTINCT_LEDGER_CTE + """
SELECT asset_id, symbol, vol, CAST(ROW_NUMBER() OVER (ORDER BY vol DESC, asset_id) AS INTEGER) AS rank
FROM (SELECT a.asset_id, a.symbol,
             CAST(SUM(CAST(t.quantity AS DECIMAL(38,4)) * t.price_per_unit) AS DECIMAL(38,6)) AS vol
      FROM dl t JOIN assets a ON a.asset_id = t.asset_id GROUP BY a.asset_id, a.symbol) v
"""

DAILY_VOLUME_SQL = "WITH " + DISTINCT_LEDGER_CTE + """
SELECT CAST(transaction_date AS DATE) AS day,
       CAST(SUM(CAST(quantity AS DECIMAL(38,4)) * price_per_unit) AS DECIMAL(38,6)) AS day_vol
FROM dl WHERE transaction_date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 14
"""

STAGNANT_PORTFOLIOS_SQL = """
SELECT p.portfolio_id, u.username, p.name AS p_name
FROM portfolios p JOIN users u ON u.user_id = p.user_id
WHERE p.portfolio_id NOT IN (
  SELECT portfolio_id FROM trade_ledger
  WHERE transaction_date > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY)
"""

NAMED_TRADES_CTE = DISTINCT_LEDGER_CTE + """,
named AS (
  SELECT t.transaction_id, t.request_id, p.name AS portfolio_name, a.symbol,
         CASE t.type_id WHEN 1 THEN 'BUY' ELSE 'SELL' END AS type_name,
         t.quantity, t.price_per_unit, t.transaction_date, t.portfolio_id, p.user_id,
         CASE WHEN t.request_id IS NULL THEN 'LEGACY_RESTORED'
              ELSE 'REQ_' || CAST(t.request_id AS VARCHAR) END AS origin
  FROM dl t JOIN portfolios p ON p.portfolio_id = t.portfolio_id
  JOIN assets a ON a.asset_id = t.asset_id WHERE t.type_id IN (1, 2))
"""

LEDGER_DETAIL_SQL = "WITH " + NAMED_TRADES_CTE + """
SELECT transaction_id, request_id, portfolio_name, symbol, type_name, quantity, price_per_unit,
       transaction_date, origin FROM named
"""

LEDGER_PAGE_SQL = "WITH " + NAMED_TRADES_CTE + """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC)
              AS BIGINT) AS position,
         transaction_id, portfolio_name, symbol, type_name, quantity, price_per_unit,
         transaction_date, origin FROM named) t
WHERE position BETWEEN 51 AND 100
"""

PAGE_COUNTS_SQL = "WITH " + NAMED_TRADES_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS total, CAST((COUNT(*) + 49) // 50 AS BIGINT) AS total_pages
FROM named
"""

PENDING_REQUESTS_SQL = """
SELECT r.request_id, r.user_id, r.portfolio_id, r.asset_id, r.quantity, r.requested_price,
       r.created_at, u.username AS operative_name, a.symbol,
       CASE r.type_id WHEN 1 THEN 'BUY' ELSE 'SELL' END AS type_name, 'PENDING' AS status_name
FROM trade_requests r JOIN users u ON u.user_id = r.user_id JOIN assets a ON a.asset_id = r.asset_id
WHERE r.status_id = 1 AND r.type_id IN (1, 2)
"""

RECENT_REQUESTS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, request_id, symbol, transaction_type, status FROM (
  SELECT r.user_id, r.request_id, a.symbol,
         CASE r.type_id WHEN 1 THEN 'BUY' ELSE 'SELL' END AS transaction_type,
         CASE r.status_id WHEN 1 THEN 'PENDING' WHEN 2 THEN 'APPROVED' ELSE 'REJECTED' END AS status,
         ROW_NUMBER() OVER (PARTITION BY r.user_id
                            ORDER BY r.created_at DESC NULLS LAST, r.request_id DESC) AS rank
  FROM trade_requests r JOIN assets a ON a.asset_id = r.asset_id
  WHERE r.type_id IN (1, 2) AND r.status_id IN (1, 2, 3)) t
WHERE rank <= 10
"""

RECENT_TRANSACTIONS_SQL = "WITH " + NAMED_TRADES_CTE + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, transaction_id, portfolio_id, symbol,
       transaction_type, quantity, price_per_unit, transaction_date FROM (
  SELECT user_id, transaction_id, portfolio_id, symbol, type_name AS transaction_type, quantity,
         price_per_unit, transaction_date,
         ROW_NUMBER() OVER (PARTITION BY user_id
                            ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC) AS rank
  FROM named) t
WHERE rank <= 10
"""

USER_PROFILES_SQL = """
SELECT user_id, username, email, CASE role_id WHEN 1 THEN 'admin' ELSE 'user' END AS role_name,
       created_at
FROM users WHERE role_id IN (1, 2)
"""

USERS_PAGE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC NULLS LAST, user_id DESC) AS BIGINT) AS position,
       user_id, username, email, CASE role_id WHEN 1 THEN 'admin' ELSE 'user' END AS role_name,
       created_at
FROM users WHERE role_id IN (1, 2)
ORDER BY position LIMIT 20
"""

USERS_BY_ROLE_SQL = """
SELECT CASE role_id WHEN 1 THEN 'admin' ELSE 'user' END AS role, COUNT(*) AS count
FROM users WHERE role_id IN (1, 2) GROUP BY role_id
"""

NEWEST_USERS_SQL = """
SELECT user_id, CAST(ROW_NUMBER() OVER (ORDER BY user_id DESC) AS INTEGER) AS rank
FROM users WHERE role_id = 2 ORDER BY user_id DESC LIMIT 500
"""

NEWEST_USER_PORTFOLIOS_SQL = """
SELECT portfolio_id, user_id FROM portfolios
WHERE user_id IN (SELECT user_id FROM users WHERE role_id = 2 ORDER BY user_id DESC LIMIT 500)
"""

NEWS_WITH_SYMBOLS_SQL = """
SELECT n.news_id, n.headline, n.source, n.published_at,
       COALESCE(s.syms, 'GLOBAL') AS related_asset_symbols
FROM market_news n LEFT JOIN (
  SELECT news_id, string_agg(symbol, ', ' ORDER BY symbol COLLATE C) AS syms
  FROM (SELECT DISTINCT l.news_id, a.symbol FROM market_news_assets l
        JOIN assets a ON a.asset_id = l.asset_id) d
  GROUP BY news_id) s ON s.news_id = n.news_id
"""

LATEST_NEWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY published_at DESC NULLS LAST, news_id DESC) AS INTEGER) AS position,
       news_id, headline, source, published_at
FROM market_news ORDER BY position LIMIT 5
"""

RECENT_AUDIT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY "timestamp" DESC NULLS LAST, log_id DESC) AS INTEGER) AS position,
       log_id, action, "timestamp"
FROM audit_logs ORDER BY position LIMIT 20
"""

ASSET_LISTING_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lower(strip_accents(symbol)), asset_id) AS BIGINT) AS position,
       asset_id, symbol, name, asset_type, current_price, last_updated
FROM assets
"""

ABOVE_MEAN_ASSETS_SQL = """
SELECT asset_id, symbol, current_price FROM assets
WHERE current_price * (SELECT COUNT(*) FROM assets) > (SELECT SUM(current_price) FROM assets)
ORDER BY current_price DESC, asset_id LIMIT 15
"""

ASSET_UNIVERSE_SQL = """
SELECT asset_id, symbol, current_price FROM assets WHERE symbol ILIKE '%.NS'
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ["users", "assets", "portfolios", "holdings", "trade_requests", "trade_ledger",
              "audit_logs", "market_news", "market_news_assets", "order_tickets",
              "request_decisions", "legacy_dump"])
