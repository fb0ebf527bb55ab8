"""Whole-page jobs: every user's dashboard, the administrator's analytics,
one compliance alert table, and ad-hoc SQL over the tables and views.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.codes import role_name
from ledgerlake.functions.money import notional, to_cents
from ledgerlake.functions.times import at
from ledgerlake.operators import reports as R
from ledgerlake.operators import risk as K
from ledgerlake.operators import valuation as V
from ledgerlake.operators.reports import HIGH_VALUE_THRESHOLD
from ledgerlake.schemas import CORE_TABLES
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import distinct_ledger, read_tables

AS_OF = datetime(2026, 1, 1)


def _top_list(df: DataFrame, key: str, rank: str, fields: list[str], name: str) -> DataFrame:
    """Per-key array of up to n ranked structs, in rank order."""
    return (df.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(rank).alias("rank"), *fields)))
                 .alias(name)))


def user_dashboard(users: DataFrame, portfolios: DataFrame, holdings: DataFrame,
                   assets: DataFrame, news: DataFrame, links: DataFrame,
                   requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """The dashboards of all users at once: a row for each of a user's portfolios.

    The row has the portfolio at cost with all its marked positions (one for
    each asset at most), and of its owner the profile, unrealised totals and
    labels, the ten largest positions, ten newest requests and trades, and the
    five newest stories with their symbols. A user without a portfolio has one
    row. A row for each user would gather all positions of an owner of most
    portfolios in one task.
    """
    by_portfolio = V.portfolio_cost_basis(portfolios, holdings)
    marked = V.holding_metrics(holdings, assets, portfolios).groupBy("portfolio_id").agg(
        F.array_sort(F.collect_list(F.struct("asset_id", "symbol", "quantity", "total_holding_value",
                                             "pl_percentage"))).alias("positions"))
    owned = by_portfolio.join(marked, "portfolio_id", "left").select(
        "user_id", "portfolio_id", F.col("name").alias("portfolio_name"),
        F.col("cost_basis").alias("portfolio_cost"), F.coalesce("positions", F.array()).alias("positions"))
    cost = (by_portfolio.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_portfolios"),
                 F.sum("cost_basis").cast("decimal(38,6)").alias("cost_basis")))
    pnl = V.performance_labels(V.user_totals(users, portfolios, holdings, assets))
    tops = _top_list(V.top_holdings(holdings, assets, portfolios), "user_id", "rank",
                     ["portfolio_id", "symbol", "value"], "top_holdings")
    reqs = _top_list(R.recent_requests(requests, assets), "user_id", "rank",
                     ["request_id", "symbol", "transaction_type", "status"], "recent_requests")
    trades = _top_list(R.recent_transactions(ledger, portfolios, assets), "user_id", "rank",
                       ["transaction_id", "symbol", "transaction_type", "quantity",
                        "price_per_unit", "transaction_date"], "recent_trades")
    stories = R.latest_news(R.news_with_symbols(news, links, assets), more=("related_asset_symbols",))
    headlines = [r.asDict() for r in stories.collect()]   # at most five rows
    news_col = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in h.items()]) for h in headlines]) \
        if headlines else F.array()
    zero = F.lit(0).cast("decimal(38,6)")
    return (users.select("user_id", "username", "email", role_name().alias("role_name"))
            .join(cost, "user_id", "left").join(pnl, "user_id", "left")
            .join(tops, "user_id", "left")
            .join(reqs, "user_id", "left").join(trades, "user_id", "left")
            .withColumn("n_portfolios", F.coalesce("n_portfolios", F.lit(0)).cast("long"))
            .withColumn("cost_basis", F.coalesce("cost_basis", zero))
            .withColumn("latest_news", news_col)
            .join(owned, "user_id", "left"))


def user_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["users", "portfolios", "holdings", "assets", "market_news",
                                  "market_news_assets", "trade_requests", "trade_ledger"])
    return user_dashboard(t["users"], t["portfolios"], t["holdings"], t["assets"],
                          t["market_news"], t["market_news_assets"], t["trade_requests"],
                          t["trade_ledger"])


def _section(df: DataFrame, name: str, label, amount, order: list) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(F.lit(name).alias("section"), F.row_number().over(w).cast("int").alias("position"),
                     label.cast("string").alias("label"), amount.cast("decimal(38,6)").alias("amount"))


def admin_intel(users: DataFrame, portfolios: DataFrame, holdings: DataFrame, assets: DataFrame,
                ledger: DataFrame, audit_logs: DataFrame, as_of: datetime, distinct: bool = False) -> DataFrame:
    """The administrator's analytics page as one (section, position, label, amount) table.

    Each section is a small bounded result (statistics, a top-k or a
    per-type or per-role aggregate) of an operator over whole tables, so
    the union is small however large the tables are. Three sections read the
    ledger; with ``distinct=True``, a ledger without repeated rows, none of
    them shuffles it whole.
    """
    trades = distinct_ledger(ledger, distinct)
    values = V.portfolio_market_value(portfolios, holdings, assets)
    stats = V.portfolio_value_stats(values)
    sections = [
        _section(stats.select(F.lit("max_val").alias("l"), F.col("max_val").alias("a")),
                 "value_stats", F.col("l"), F.col("a"), ["l"]),
        _section(stats.select(F.lit("avg_val").alias("l"), F.col("avg_val").alias("a")),
                 "value_stats_mean", F.col("l"), F.col("a"), ["l"]),
        _section(R.users_by_role(users), "users_by_role", F.col("role"), F.col("count"), ["role"]),
        _section(V.allocation_by_type(holdings, assets), "allocation", F.col("asset_type"),
                 F.col("total_value"), ["asset_type"]),
        _section(V.asset_popularity(assets, holdings).where(F.col("rank") <= 10), "popularity",
                 F.concat_ws(":", "symbol", "sentiment"), F.col("watch_count"), ["rank"]),
        _section(R.high_value_trades(trades, portfolios, users, distinct=True).limit(10), "large_trades",
                 F.concat_ws(" ", "username", "transaction_type"), F.col("notional"),
                 [F.col("transaction_date").desc_nulls_last(), F.col("transaction_id").desc()]),
        _section(K.leaderboard(portfolios, users, holdings, assets), "leaders",
                 F.col("portfolio_name"), F.col("total_value"), ["position"]),
        _section(R.above_mean_assets(assets), "above_mean_assets", F.col("symbol"),
                 F.col("current_price"), [F.col("current_price").desc(), "asset_id"]),
        _section(R.recent_audit(audit_logs), "audit", F.col("action"), F.lit(None), ["position"]),
        _section(R.top_assets_by_volume(trades, assets, distinct=True).where(F.col("rank") <= 10), "asset_volume",
                 F.col("symbol"), F.col("vol"), ["rank"]),
        _section(R.daily_volume(trades, distinct=True), "daily_volume", F.col("day"), F.col("day_vol"),
                 [F.col("day").desc()]),
        _section(R.stagnant_portfolios(portfolios, users, ledger, as_of)
                 .orderBy("portfolio_id").limit(20), "stagnant",
                 F.concat_ws(":", "username", "p_name"), F.col("portfolio_id"), ["portfolio_id"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def admin_intel_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["users", "portfolios", "holdings", "assets", "trade_ledger",
                                  "audit_logs"])
    narrow = distinct_ledger(t["trade_ledger"].select(
        "transaction_id", "portfolio_id", "asset_id", "type_id", "quantity", "price_per_unit", "transaction_date"))
    path = f"{new_work_dir(spark, 'admin_intel')}/ledger"
    narrow.write.parquet(path)   # repeated rows are dropped once, for all sections
    return admin_intel(t["users"], t["portfolios"], t["holdings"], t["assets"],
                       spark.read.parquet(path), t["audit_logs"], AS_OF, distinct=True)


def compliance_alerts(ledger: DataFrame, holdings: DataFrame, assets: DataFrame,
                      portfolios: DataFrame, requests: DataFrame, since: datetime,
                      threshold: str = K.CONCENTRATION_THRESHOLD) -> DataFrame:
    """Large trades, concentrated positions, stagnant portfolios and requests
    placed on another user's portfolio, as one (alert_type, portfolio_id, ref_id) table."""
    large = (distinct_ledger(ledger.where(notional() > F.lit(Decimal(HIGH_VALUE_THRESHOLD)))
                             .select("transaction_id", "portfolio_id"))
             .select(F.lit("LARGE_TRADE").alias("alert_type"), "portfolio_id",
                     F.col("transaction_id").alias("ref_id")))
    priced = V.priced_holdings(holdings, assets)
    totals = priced.groupBy("portfolio_id").agg(to_cents(F.sum("position_value")).alias("_total"))
    concentrated = (priced.join(totals, "portfolio_id")
                    .where((F.col("_total") > 0)
                           & (F.col("position_value") > F.col("_total") * F.lit(Decimal(threshold))))
                    .select(F.lit("CONCENTRATION").alias("alert_type"), "portfolio_id",
                            F.col("asset_id").alias("ref_id")))
    active = (ledger.where(F.col("transaction_date") > at(since))
              .select("portfolio_id").distinct())
    stagnant = (portfolios.select("portfolio_id").join(active, "portfolio_id", "left_anti")
                .select(F.lit("STAGNANT").alias("alert_type"), "portfolio_id",
                        F.lit(None).cast("long").alias("ref_id")))
    foreign = (requests.select("request_id", "portfolio_id", F.col("user_id").alias("_req_user"))
               .join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
               .where(F.col("_req_user") != F.col("user_id"))
               .select(F.lit("FOREIGN_REQUEST").alias("alert_type"), "portfolio_id",
                       F.col("request_id").alias("ref_id")))
    return large.unionByName(concentrated).unionByName(stagnant).unionByName(foreign)


def compliance_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["trade_ledger", "holdings", "assets", "portfolios",
                                  "trade_requests"])
    return compliance_alerts(t["trade_ledger"], t["holdings"], t["assets"], t["portfolios"],
                             t["trade_requests"], AS_OF - timedelta(days=30))


def register_views(tables: dict[str, DataFrame], text: str) -> None:
    """Temp views for every table and, if `text` names it, the ranking view, which takes jobs to build."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if "portfolio_rankings" in text.lower():
        K.portfolio_rankings(tables["portfolios"], tables["users"], tables["holdings"],
                             tables["assets"]).createOrReplaceTempView("portfolio_rankings")
    K.concentration_risk(tables["holdings"], tables["assets"], tables["portfolios"],
                         tables["users"]).createOrReplaceTempView("concentration_risk")


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str,
              args: dict | None = None) -> DataFrame:
    """Run a user's query (Spark SQL, named parameters) over tables and views."""
    register_views(tables, text)
    return spark.sql(text, args or {})


RISK_BY_PROFILE_QUERY = """
SELECT c.risk_profile, COUNT(*) AS positions, SUM(c.position_value) AS exposure,
       COUNT(DISTINCT c.portfolio_id) AS portfolios
FROM concentration_risk c
JOIN portfolio_rankings r ON r.portfolio_id = c.portfolio_id
WHERE r.global_rank <= :top
GROUP BY c.risk_profile
"""


def adhoc_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Concentration exposure of the most valuable portfolios, as a user would ask it."""
    tables = read_tables(spark, root, CORE_TABLES + ["order_tickets", "request_decisions",
                                                     "legacy_dump"])
    n = tables["portfolios"].count()
    return adhoc_sql(spark, tables, RISK_BY_PROFILE_QUERY, {"top": n})


COMPLIANCE_ALERTS_SQL = """
WITH dl AS (SELECT DISTINCT * FROM trade_ledger),
pos AS (SELECT h.portfolio_id, h.asset_id,
               CAST(h.quantity AS DECIMAL(38,4)) * a.current_price AS v
        FROM holdings h JOIN assets a ON a.asset_id = h.asset_id),
tot AS (SELECT portfolio_id, CAST(ROUND(SUM(v), 2) AS DECIMAL(15,2)) AS total FROM pos
        GROUP BY portfolio_id)
SELECT 'LARGE_TRADE' AS alert_type, portfolio_id, transaction_id AS ref_id FROM dl
WHERE CAST(quantity AS DECIMAL(38,4)) * price_per_unit > 1000000
UNION ALL
SELECT 'CONCENTRATION', pos.portfolio_id, pos.asset_id FROM pos JOIN tot USING (portfolio_id)
WHERE tot.total > 0 AND pos.v > 0.40 * tot.total
UNION ALL
SELECT 'STAGNANT', portfolio_id, CAST(NULL AS BIGINT) FROM portfolios
WHERE portfolio_id NOT IN (SELECT portfolio_id FROM trade_ledger
                           WHERE transaction_date > TIMESTAMP '2025-12-02 00:00:00')
UNION ALL
SELECT 'FOREIGN_REQUEST', r.portfolio_id, r.request_id FROM trade_requests r
JOIN portfolios p ON p.portfolio_id = r.portfolio_id WHERE p.user_id <> r.user_id
"""
