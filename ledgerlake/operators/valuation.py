"""Marking stored positions to market, per position, portfolio and user.

Assets are a fixed-size dimension, so the planner broadcasts them from
their measured size; portfolios and users grow with the data and join by
shuffle, with adaptive execution splitting any skewed partition. A
portfolio holds at most one row per asset, so per-portfolio groups are
bounded by the asset count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import notional, ratio, to_cents
from ledgerlake.functions.text import ci_ai

# Return thresholds in percent for the performance tiers.
ALPHA_PCT = 15
OUTPERFORM_PCT = 5


def priced_holdings(holdings: DataFrame, assets: DataFrame) -> DataFrame:
    """Holdings whose asset exists, with symbol, price and market value."""
    return (holdings.join(assets.select("asset_id", "symbol", "current_price", "asset_type"),
                          "asset_id")
            .withColumn("position_value", notional("quantity", "current_price")))


def holding_metrics(holdings: DataFrame, assets: DataFrame,
                    portfolios: DataFrame) -> DataFrame:
    """Every position with value at current price and unrealised P/L percent."""
    priced = priced_holdings(holdings, assets)
    return (priced.join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
            .select("user_id", "portfolio_id", "asset_id", "quantity", "average_buy_price",
                    "symbol", "current_price",
                    F.col("position_value").alias("total_holding_value"),
                    (ratio(F.col("current_price") - F.col("average_buy_price"),
                           F.col("average_buy_price")) * 100).alias("pl_percentage")))


def portfolio_cost_basis(portfolios: DataFrame, holdings: DataFrame) -> DataFrame:
    """Sum of quantity x average cost per portfolio, 0 when it holds nothing."""
    cost = (holdings.groupBy("portfolio_id")
            .agg(F.sum(notional("quantity", "average_buy_price")).alias("cost_basis")))
    return (portfolios.select("portfolio_id", "user_id", "name")
            .join(cost, "portfolio_id", "left")
            .select("portfolio_id", "user_id", "name",
                    F.coalesce("cost_basis", F.lit(0)).cast("decimal(38,6)").alias("cost_basis")))


def live_values(holdings: DataFrame, assets: DataFrame) -> DataFrame:
    """portfolio_id -> value at current prices, rounded to cents after summing."""
    return (priced_holdings(holdings, assets).groupBy("portfolio_id")
            .agg(to_cents(F.sum("position_value")).alias("live_value")))


def portfolio_market_value(portfolios: DataFrame, holdings: DataFrame,
                           assets: DataFrame) -> DataFrame:
    """Every portfolio with ``total_value`` recomputed at current prices."""
    return (portfolios.select("portfolio_id", "user_id", "name")
            .join(live_values(holdings, assets), "portfolio_id", "left")
            .select("portfolio_id", "user_id", "name",
                    F.coalesce("live_value", to_cents(F.lit(0))).alias("total_value")))


def refresh_portfolio_values(portfolios: DataFrame, holdings: DataFrame, assets: DataFrame,
                             changed: DataFrame) -> DataFrame:
    """Revalue only the portfolios in ``changed``; the rest keep their cached value.

    ``changed`` holds portfolio ids. Returns portfolio_id, touched and
    total_value, where touched portfolios get their value at current prices
    (0.00 when empty) and the others their stored total_value, null included.
    """
    flagged = changed.select("portfolio_id").distinct().withColumn("touched", F.lit(True))
    live = (live_values(holdings.join(flagged.select("portfolio_id"), "portfolio_id", "left_semi"),
                        assets))
    return (portfolios.select("portfolio_id", "total_value")
            .join(flagged, "portfolio_id", "left").join(live, "portfolio_id", "left")
            .select("portfolio_id", F.coalesce("touched", F.lit(False)).alias("touched"),
                    F.when(F.col("touched"), F.coalesce("live_value", to_cents(F.lit(0))))
                     .otherwise(F.col("total_value")).alias("total_value")))


def stale_portfolio_values(portfolios: DataFrame, holdings: DataFrame,
                           assets: DataFrame) -> DataFrame:
    """Portfolios whose cached value is missing or differs from the live one."""
    live = portfolio_market_value(portfolios, holdings, assets).select(
        "portfolio_id", F.col("total_value").alias("live_value"))
    return (portfolios.select("portfolio_id", F.col("total_value").alias("stored_value"))
            .join(live, "portfolio_id")
            .where(F.col("stored_value").isNull() | (F.col("stored_value") != F.col("live_value")))
            .select("portfolio_id", "stored_value", "live_value",
                    (F.col("live_value") - F.col("stored_value")).cast("decimal(16,2)")
                    .alias("difference")))


def user_totals(users: DataFrame, portfolios: DataFrame, holdings: DataFrame,
                assets: DataFrame) -> DataFrame:
    """Per user: position count, value, cost and unrealised gain, exact."""
    per_user = (priced_holdings(holdings, assets)
                .join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_holdings"),
                     F.sum("position_value").alias("total_valuation"),
                     F.sum(notional("quantity", "average_buy_price")).alias("total_cost")))
    zero = F.lit(0).cast("decimal(38,6)")
    return (users.select("user_id").join(per_user, "user_id", "left")
            .select("user_id",
                    F.coalesce("n_holdings", F.lit(0)).cast("long").alias("n_holdings"),
                    F.coalesce(F.col("total_valuation").cast("decimal(38,6)"), zero).alias("total_valuation"),
                    F.coalesce(F.col("total_cost").cast("decimal(38,6)"), zero).alias("total_cost"))
            .withColumn("total_pl", (F.col("total_valuation") - F.col("total_cost")).cast("decimal(38,6)")))


def _perf_pct() -> F.Column:
    return (F.when(F.col("total_cost") > 0,
                   F.col("total_pl").cast("double") / F.col("total_cost").cast("double") * 100)
            .otherwise(F.lit(0.0)))


def user_pnl(users: DataFrame, portfolios: DataFrame, holdings: DataFrame,
             assets: DataFrame) -> DataFrame:
    """Unrealised profit and loss per user over all their portfolios."""
    return (user_totals(users, portfolios, holdings, assets)
            .withColumn("perf_pct", _perf_pct())
            .select("user_id", "n_holdings", "total_valuation", "total_cost", "total_pl", "perf_pct"))


def performance_labels(totals: DataFrame) -> DataFrame:
    """Per-user totals (see ``user_totals``) with return, sentiment and tier.

    Tiers compare exactly: gain x 100 against threshold x cost, in decimals.
    """
    pl100 = F.col("total_pl") * 100
    cost = F.col("total_cost")
    return totals.select(
        "*", _perf_pct().alias("perf_pct"),
        F.when(F.col("total_pl") > 0, "BULLISH").otherwise("BEARISH").alias("market_sentiment"),
        F.when((cost > 0) & (pl100 > cost * ALPHA_PCT), "ALPHA")
         .when((cost > 0) & (pl100 > cost * OUTPERFORM_PCT), "OUTPERFORMING")
         .otherwise("NOMINAL").alias("performance_status"))


def user_performance(users: DataFrame, portfolios: DataFrame, holdings: DataFrame,
                     assets: DataFrame) -> DataFrame:
    """Sentiment by the sign of the gain, tier by the percentage return."""
    return performance_labels(user_totals(users, portfolios, holdings, assets)).select(
        "user_id", "perf_pct", "market_sentiment", "performance_status")


def portfolio_value_stats(values: DataFrame) -> DataFrame:
    """Largest and mean of ``total_value`` (nulls as 0.00); nulls on no rows."""
    v = F.coalesce(F.col("total_value"), F.lit(0).cast("decimal(15,2)"))
    return values.agg(F.max(v).alias("max_val"),
                      F.try_divide(F.sum(v).cast("double"), F.count(F.lit(1))).alias("avg_val"))


def allocation_by_type(holdings: DataFrame, assets: DataFrame) -> DataFrame:
    """Market value per asset type, types compared ignoring case and accents."""
    return (priced_holdings(holdings, assets)
            .groupBy(ci_ai("asset_type").alias("_type"))
            .agg(F.min("asset_type").alias("asset_type"),
                 F.sum("position_value").cast("decimal(38,6)").alias("total_value"))
            .select("asset_type", "total_value"))


def top_holdings(holdings: DataFrame, assets: DataFrame, portfolios: DataFrame,
                 n: int = 10) -> DataFrame:
    """Each user's n largest positions by market value.

    ``row_number() <= n`` lets Spark keep only each user's first n rows in
    every partition before the shuffle, so a user with a huge book sends n
    rows per partition, not the whole book.
    """
    w = Window.partitionBy("user_id").orderBy(
        F.col("position_value").desc(), "portfolio_id", "asset_id")
    return (priced_holdings(holdings, assets)
            .join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "portfolio_id",
                    "asset_id", "symbol", F.col("position_value").alias("value")))


def asset_popularity(assets: DataFrame, holdings: DataFrame,
                     hot: int = 10, cold: int = 3) -> DataFrame:
    """Assets by the number of stored positions holding them.

    BULLISH above ``hot`` holders, STAGNANT below ``cold``, else NOMINAL.
    The ranking window runs over the asset dimension, which has a fixed size.
    """
    counts = holdings.groupBy("asset_id").agg(F.count(F.lit(1)).alias("watch_count"))
    w = Window.orderBy(F.col("watch_count").desc(), "asset_id")
    return (assets.select("asset_id", "symbol").join(counts, "asset_id", "left")
            .withColumn("watch_count", F.coalesce("watch_count", F.lit(0)).cast("long"))
            .select("asset_id", "symbol", "watch_count",
                    F.when(F.col("watch_count") > hot, "BULLISH")
                     .when(F.col("watch_count") < cold, "STAGNANT")
                     .otherwise("NOMINAL").alias("sentiment"),
                    F.row_number().over(w).cast("int").alias("rank")))


HOLDING_METRICS_SQL = """
SELECT p.user_id, h.portfolio_id, h.asset_id, h.quantity, h.average_buy_price, a.symbol,
       a.current_price,
       CAST(CAST(h.quantity AS DECIMAL(38,4)) * a.current_price AS DECIMAL(31,6)) AS total_holding_value,
       CASE WHEN h.average_buy_price = 0 THEN NULL
            ELSE CAST(a.current_price - h.average_buy_price AS DOUBLE)
                 / CAST(h.average_buy_price AS DOUBLE) * 100 END AS pl_percentage
FROM holdings h JOIN assets a ON a.asset_id = h.asset_id
JOIN portfolios p ON p.portfolio_id = h.portfolio_id
"""

PORTFOLIO_COST_BASIS_SQL = """
SELECT p.portfolio_id, p.user_id, p.name,
       CAST(COALESCE((SELECT SUM(CAST(h.quantity AS DECIMAL(38,4)) * h.average_buy_price)
                      FROM holdings h WHERE h.portfolio_id = p.portfolio_id), 0) AS DECIMAL(38,6))
         AS cost_basis
FROM portfolios p
"""

LIVE_VALUES_CTE = """
live AS (
  SELECT h.portfolio_id,
         CAST(ROUND(SUM(CAST(h.quantity AS DECIMAL(38,4)) * a.current_price), 2) AS DECIMAL(15,2)) AS v
  FROM holdings h JOIN assets a ON a.asset_id = h.asset_id GROUP BY h.portfolio_id),
valued AS (
  SELECT p.portfolio_id, p.user_id, p.name, p.total_value AS stored,
         COALESCE(l.v, CAST(0 AS DECIMAL(15,2))) AS total_value
  FROM portfolios p LEFT JOIN live l ON l.portfolio_id = p.portfolio_id)
"""

PORTFOLIO_MARKET_VALUE_SQL = "WITH " + LIVE_VALUES_CTE + """
SELECT portfolio_id, user_id, name, total_value FROM valued
"""

STALE_PORTFOLIO_VALUES_SQL = "WITH " + LIVE_VALUES_CTE + """
SELECT portfolio_id, stored AS stored_value, total_value AS live_value,
       CAST(total_value - stored AS DECIMAL(16,2)) AS difference
FROM valued WHERE stored IS NULL OR stored <> total_value
"""

USER_TOTALS_CTE = """
pos AS (
  SELECT p.user_id, CAST(h.quantity AS DECIMAL(38,4)) * a.current_price AS v,
         CAST(h.quantity AS DECIMAL(38,4)) * h.average_buy_price AS c
  FROM holdings h JOIN assets a ON a.asset_id = h.asset_id
  JOIN portfolios p ON p.portfolio_id = h.portfolio_id),
agg AS (
  SELECT u.user_id, COUNT(pos.v) AS n_holdings,
         CAST(COALESCE(SUM(pos.v), 0) AS DECIMAL(38,6)) AS total_valuation,
         CAST(COALESCE(SUM(pos.c), 0) AS DECIMAL(38,6)) AS total_cost
  FROM users u LEFT JOIN pos ON pos.user_id = u.user_id GROUP BY u.user_id),
pnl AS (
  SELECT *, CAST(total_valuation - total_cost AS DECIMAL(38,6)) AS total_pl,
         CASE WHEN total_cost > 0 THEN CAST(total_valuation - total_cost AS DOUBLE)
              / CAST(total_cost AS DOUBLE) * 100 ELSE 0.0 END AS perf_pct
  FROM agg)
"""

USER_PNL_SQL = "WITH " + USER_TOTALS_CTE + """
SELECT user_id, n_holdings, total_valuation, total_cost, total_pl, perf_pct FROM pnl
"""

USER_PERFORMANCE_SQL = "WITH " + USER_TOTALS_CTE + """
SELECT user_id, perf_pct,
       CASE WHEN total_pl > 0 THEN 'BULLISH' ELSE 'BEARISH' END AS market_sentiment,
       CASE WHEN total_cost > 0 AND total_pl * 100 > total_cost * 15 THEN 'ALPHA'
            WHEN total_cost > 0 AND total_pl * 100 > total_cost * 5 THEN 'OUTPERFORMING'
            ELSE 'NOMINAL' END AS performance_status
FROM pnl
"""

PORTFOLIO_VALUE_STATS_SQL = "WITH " + LIVE_VALUES_CTE + """
SELECT MAX(total_value) AS max_val, CAST(SUM(total_value) AS DOUBLE) / COUNT(*) AS avg_val
FROM valued
"""

ALLOCATION_BY_TYPE_SQL = """
SELECT MIN(a.asset_type) AS asset_type,
       CAST(SUM(CAST(h.quantity AS DECIMAL(38,4)) * a.current_price) AS DECIMAL(38,6)) AS total_value
FROM holdings h JOIN assets a ON a.asset_id = h.asset_id
GROUP BY lower(strip_accents(a.asset_type))
"""

TOP_HOLDINGS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, portfolio_id, asset_id, symbol, value FROM (
  SELECT p.user_id, h.portfolio_id, h.asset_id, a.symbol,
         CAST(CAST(h.quantity AS DECIMAL(38,4)) * a.current_price AS DECIMAL(31,6)) AS value,
         ROW_NUMBER() OVER (PARTITION BY p.user_id
                            ORDER BY CAST(h.quantity AS DECIMAL(38,4)) * a.current_price DESC,
                                     h.portfolio_id, h.asset_id) AS rank
  FROM holdings h JOIN assets a ON a.asset_id = h.asset_id
  JOIN portfolios p ON p.portfolio_id = h.portfolio_id) t
WHERE rank <= 10
"""

ASSET_POPULARITY_SQL = """
SELECT asset_id, symbol, watch_count,
       CASE WHEN watch_count > 10 THEN 'BULLISH' WHEN watch_count < 3 THEN 'STAGNANT'
            ELSE 'NOMINAL' END AS sentiment,
       CAST(ROW_NUMBER() OVER (ORDER BY watch_count DESC, asset_id) AS INTEGER) AS rank
FROM (SELECT a.asset_id, a.symbol, COUNT(h.asset_id) AS watch_count
      FROM assets a LEFT JOIN holdings h ON h.asset_id = a.asset_id
      GROUP BY a.asset_id, a.symbol) t
"""

