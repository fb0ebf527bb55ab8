"""Every query with reference SQL gives the same rows as DuckDB running it.

Both run over the same Parquet tables: the small scale and the copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from ledgerlake.operators import integrity, market, reports, risk, valuation
from ledgerlake.plans import maintenance, pages, snapshots
from ledgerlake.plans import reports as jobs

TABLES = ["users", "assets", "portfolios", "holdings", "trade_requests", "trade_ledger",
          "audit_logs", "market_news", "market_news_assets", "order_tickets",
          "request_decisions", "legacy_dump"]

PAIRS = {
    "holding_metrics": (jobs.holding_metrics, valuation.HOLDING_METRICS_SQL),
    "portfolio_cost_basis": (jobs.portfolio_cost_basis, valuation.PORTFOLIO_COST_BASIS_SQL),
    "portfolio_market_value": (jobs.portfolio_market_value, valuation.PORTFOLIO_MARKET_VALUE_SQL),
    "stale_portfolio_values": (jobs.stale_portfolio_values, valuation.STALE_PORTFOLIO_VALUES_SQL),
    "user_pnl": (jobs.user_pnl, valuation.USER_PNL_SQL),
    "user_performance": (jobs.user_performance, valuation.USER_PERFORMANCE_SQL),
    "portfolio_value_stats": (jobs.portfolio_value_stats, valuation.PORTFOLIO_VALUE_STATS_SQL),
    "allocation_by_type": (jobs.allocation_by_type, valuation.ALLOCATION_BY_TYPE_SQL),
    "top_holdings": (jobs.top_holdings, valuation.TOP_HOLDINGS_SQL),
    "asset_popularity": (jobs.asset_popularity, valuation.ASSET_POPULARITY_SQL),
    "concentration_risk": (jobs.concentration_risk, risk.CONCENTRATION_RISK_SQL),
    "portfolio_rankings": (jobs.portfolio_rankings, risk.PORTFOLIO_RANKINGS_SQL),
    "leaderboard": (jobs.leaderboard, risk.LEADERBOARD_SQL),
    "price_shock": (jobs.price_shock, risk.PRICE_SHOCK_TECH_BOOM_SQL),
    "oracle_repricing": (jobs.oracle_repricing, risk.ORACLE_REPRICING_SQL),
    "high_value_trades": (jobs.high_value_trades, reports.HIGH_VALUE_TRADES_SQL),
    "top_assets_by_volume": (jobs.top_assets_by_volume, reports.TOP_ASSETS_BY_VOLUME_SQL),
    "daily_volume": (jobs.daily_volume, reports.DAILY_VOLUME_SQL),
    "stagnant_portfolios": (jobs.stagnant_portfolios, reports.STAGNANT_PORTFOLIOS_SQL),
    "ledger_detail": (jobs.ledger_detail, reports.LEDGER_DETAIL_SQL),
    "ledger_page": (jobs.ledger_page, reports.LEDGER_PAGE_SQL),
    "page_counts": (jobs.page_counts, reports.PAGE_COUNTS_SQL),
    "pending_requests": (jobs.pending_requests, reports.PENDING_REQUESTS_SQL),
    "recent_requests": (jobs.recent_requests, reports.RECENT_REQUESTS_SQL),
    "recent_transactions": (jobs.recent_transactions, reports.RECENT_TRANSACTIONS_SQL),
    "user_profiles": (jobs.user_profiles, reports.USER_PROFILES_SQL),
    "users_page": (jobs.users_page, reports.USERS_PAGE_SQL),
    "users_by_role": (jobs.users_by_role, reports.USERS_BY_ROLE_SQL),
    "newest_users": (jobs.newest_users, reports.NEWEST_USERS_SQL),
    "newest_user_portfolios": (jobs.newest_user_portfolios, reports.NEWEST_USER_PORTFOLIOS_SQL),
    "news_with_symbols": (jobs.news_with_symbols, reports.NEWS_WITH_SYMBOLS_SQL),
    "latest_news": (jobs.latest_news, reports.LATEST_NEWS_SQL),
    "recent_audit": (jobs.recent_audit, reports.RECENT_AUDIT_SQL),
    "asset_listing": (jobs.asset_listing, reports.ASSET_LISTING_SQL),
    "above_mean_assets": (jobs.above_mean_assets, reports.ABOVE_MEAN_ASSETS_SQL),
    "asset_universe": (jobs.asset_universe, reports.ASSET_UNIVERSE_SQL),
    "table_row_counts": (jobs.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    "check_rows": (maintenance.check_rows, integrity.CHECK_ROWS_SQL),
    "check_unique": (maintenance.check_unique, integrity.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (maintenance.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "settlement_reconciliation": (maintenance.settlement_reconciliation,
                                  integrity.SETTLEMENT_RECONCILIATION_SQL),
    "audit_reconciliation": (maintenance.audit_reconciliation, integrity.AUDIT_RECONCILIATION_SQL),
    "asset_price_bars": (jobs.asset_price_bars, market.ASSET_PRICE_BARS_SQL),
    "news_trade_impact": (jobs.news_trade_impact, market.NEWS_TRADE_IMPACT_SQL),
    "wash_trades": (jobs.wash_trades, market.WASH_TRADES_SQL),
    "compliance_alerts": (pages.compliance_alerts_job, pages.COMPLIANCE_ALERTS_SQL),
    "append_ledger": (snapshots.append_ledger, snapshots.APPEND_LEDGER_SQL),
    "load_tables": (snapshots.load_tables, snapshots.LOAD_TABLES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    root = os.path.join(data_root, dataset)
    job, sql = PAIRS[name]
    got = _rows(job(spark, root).collect())
    want = _rows(_duck(root).execute(sql).fetchall())
    assert got == want
