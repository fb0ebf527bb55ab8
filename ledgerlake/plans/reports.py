"""Report jobs: each reads the tables under ``root`` and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is a folder of Parquet
tables, so a scheduler can run any of them by name.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import market as M
from ledgerlake.operators import reports as R
from ledgerlake.operators import risk as K
from ledgerlake.operators import valuation as V
from ledgerlake.operators.positions import apply_trades
from ledgerlake.schemas import ALL_TABLES
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import read_table, read_tables
from ledgerlake.sources.writes import write_parquet_all

AS_OF = datetime(2026, 1, 1)


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def holding_metrics(spark: SparkSession, root: str) -> DataFrame:
    return V.holding_metrics(*_t(spark, root, "holdings", "assets", "portfolios"))


def portfolio_cost_basis(spark: SparkSession, root: str) -> DataFrame:
    return V.portfolio_cost_basis(*_t(spark, root, "portfolios", "holdings"))


def portfolio_market_value(spark: SparkSession, root: str) -> DataFrame:
    return V.portfolio_market_value(*_t(spark, root, "portfolios", "holdings", "assets"))


def stale_portfolio_values(spark: SparkSession, root: str) -> DataFrame:
    return V.stale_portfolio_values(*_t(spark, root, "portfolios", "holdings", "assets"))


def user_pnl(spark: SparkSession, root: str) -> DataFrame:
    return V.user_pnl(*_t(spark, root, "users", "portfolios", "holdings", "assets"))


def user_performance(spark: SparkSession, root: str) -> DataFrame:
    return V.user_performance(*_t(spark, root, "users", "portfolios", "holdings", "assets"))


def portfolio_value_stats(spark: SparkSession, root: str) -> DataFrame:
    return V.portfolio_value_stats(portfolio_market_value(spark, root))


def allocation_by_type(spark: SparkSession, root: str) -> DataFrame:
    return V.allocation_by_type(*_t(spark, root, "holdings", "assets"))


def top_holdings(spark: SparkSession, root: str) -> DataFrame:
    return V.top_holdings(*_t(spark, root, "holdings", "assets", "portfolios"))


def asset_popularity(spark: SparkSession, root: str) -> DataFrame:
    return V.asset_popularity(*_t(spark, root, "assets", "holdings"))


def concentration_risk(spark: SparkSession, root: str) -> DataFrame:
    return K.concentration_risk(*_t(spark, root, "holdings", "assets", "portfolios", "users"))


def portfolio_rankings(spark: SparkSession, root: str) -> DataFrame:
    return K.portfolio_rankings(*_t(spark, root, "portfolios", "users", "holdings", "assets"))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return K.leaderboard(*_t(spark, root, "portfolios", "users", "holdings", "assets"))


def high_value_trades(spark: SparkSession, root: str) -> DataFrame:
    return R.high_value_trades(*_t(spark, root, "trade_ledger", "portfolios", "users"))


def top_assets_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return R.top_assets_by_volume(*_t(spark, root, "trade_ledger", "assets"))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_volume(read_table(spark, root, "trade_ledger"))


def stagnant_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return R.stagnant_portfolios(*_t(spark, root, "portfolios", "users", "trade_ledger"),
                                 as_of=AS_OF)


def ledger_detail(spark: SparkSession, root: str) -> DataFrame:
    return R.ledger_detail(*_t(spark, root, "trade_ledger", "portfolios", "assets"))


def ledger_page(spark: SparkSession, root: str) -> DataFrame:
    return R.ledger_page(*_t(spark, root, "trade_ledger", "portfolios", "assets"), page=2)


def page_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.page_counts(*_t(spark, root, "trade_ledger", "portfolios", "assets"))


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.pending_requests(*_t(spark, root, "trade_requests", "users", "assets"))


def recent_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.recent_requests(*_t(spark, root, "trade_requests", "assets"))


def recent_transactions(spark: SparkSession, root: str) -> DataFrame:
    return R.recent_transactions(*_t(spark, root, "trade_ledger", "portfolios", "assets"))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return R.user_profiles(read_table(spark, root, "users"))


def users_page(spark: SparkSession, root: str) -> DataFrame:
    return R.users_page(read_table(spark, root, "users"))


def users_by_role(spark: SparkSession, root: str) -> DataFrame:
    return R.users_by_role(read_table(spark, root, "users"))


def newest_users(spark: SparkSession, root: str) -> DataFrame:
    return R.newest_users(read_table(spark, root, "users"))


def newest_user_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return R.newest_user_portfolios(*_t(spark, root, "users", "portfolios"))


def news_with_symbols(spark: SparkSession, root: str) -> DataFrame:
    return R.news_with_symbols(*_t(spark, root, "market_news", "market_news_assets", "assets"))


def latest_news(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_news(read_table(spark, root, "market_news"))


def recent_audit(spark: SparkSession, root: str) -> DataFrame:
    return R.recent_audit(read_table(spark, root, "audit_logs"))


def asset_listing(spark: SparkSession, root: str) -> DataFrame:
    return R.asset_listing(read_table(spark, root, "assets"))


def above_mean_assets(spark: SparkSession, root: str) -> DataFrame:
    return R.above_mean_assets(read_table(spark, root, "assets"))


def asset_universe(spark: SparkSession, root: str) -> DataFrame:
    return R.asset_universe(read_table(spark, root, "assets"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.table_row_counts(read_tables(spark, root, ALL_TABLES))


def price_shock(spark: SparkSession, root: str) -> DataFrame:
    """Reprice assets under TECH_BOOM and write the repriced assets table."""
    out = f"{new_work_dir(spark, 'price_shock')}/assets"
    K.price_shock(read_table(spark, root, "assets"), "TECH_BOOM", AS_OF).write.parquet(out)
    return spark.read.parquet(out).select("asset_id", "current_price", "last_updated")


def oracle_repricing(spark: SparkSession, root: str) -> DataFrame:
    """TECH_BOOM shock, written, then the concentration of every position at it."""
    out = f"{new_work_dir(spark, 'oracle_repricing')}/assets"
    K.price_shock(read_table(spark, root, "assets"), "TECH_BOOM", AS_OF).write.parquet(out)
    shocked = spark.read.parquet(out)
    return K.shocked_concentration(read_table(spark, root, "holdings"), shocked,
                                   read_table(spark, root, "portfolios"),
                                   read_table(spark, root, "users"))


def asset_price_bars(spark: SparkSession, root: str) -> DataFrame:
    return M.asset_price_bars(*_t(spark, root, "trade_ledger"))


def news_trade_impact(spark: SparkSession, root: str) -> DataFrame:
    return M.news_trade_impact(*_t(spark, root, "market_news", "market_news_assets", "trade_ledger"))


def portfolio_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Month-end positions, cost and value of every portfolio over the ledger's two years."""
    return M.portfolio_value_history(*_t(spark, root, "holdings", "trade_ledger", "portfolios"), date(2024, 1, 1), 24)


def wash_trades(spark: SparkSession, root: str) -> DataFrame:
    """Assets bought in one and sold in another portfolio of a user within 24 hours."""
    return M.wash_trades(*_t(spark, root, "trade_ledger", "portfolios"))


def value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """One-day value at risk of current positions over the ledger's two years of prices.

    Positions and price moves are written first, so that Spark knows their
    sizes when it joins them.
    """
    holdings, ledger, assets, portfolios = _t(spark, root, "holdings", "trade_ledger", "assets", "portfolios")
    first, last = date(2024, 1, 1), date(2025, 12, 31)
    out = new_work_dir(spark, "value_at_risk")
    write_parquet_all({f"{out}/positions": apply_trades(holdings, ledger), f"{out}/moves": K.price_moves(ledger, first, last)})
    return K.value_at_risk(spark.read.parquet(f"{out}/positions"), spark.read.parquet(f"{out}/moves"), assets, portfolios,
                           (last - first).days)
