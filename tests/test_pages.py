"""Page jobs agree with the operators they are assembled from."""

from __future__ import annotations

from ledgerlake.operators import reports as R
from ledgerlake.operators import risk as K
from ledgerlake.operators import valuation as V
from ledgerlake.plans import pages
from ledgerlake.sources.tables import read_tables

TABLES = ["users", "portfolios", "holdings", "assets", "market_news", "market_news_assets",
          "trade_requests", "trade_ledger", "audit_logs"]


def test_admin_page_sections_equal_their_reports(spark, odd):
    t = read_tables(spark, odd, TABLES)
    page = pages.admin_intel(t["users"], t["portfolios"], t["holdings"], t["assets"],
                             t["trade_ledger"], t["audit_logs"], pages.AS_OF)
    sections: dict[str, list] = {}
    for r in page.orderBy("section", "position").collect():
        sections.setdefault(r.section, []).append((r.label, r.amount))
    leaders = K.leaderboard(t["portfolios"], t["users"], t["holdings"], t["assets"]).orderBy("position")
    assert [a for _, a in sections["leaders"]] == [r.total_value for r in leaders.collect()]
    roles = {r.role: r["count"] for r in R.users_by_role(t["users"]).collect()}
    assert {label: int(a) for label, a in sections["users_by_role"]} == roles
    days = R.daily_volume(t["trade_ledger"]).orderBy("day", ascending=False).collect()
    assert [a for _, a in sections["daily_volume"]] == [r.day_vol for r in days]
    assert len(sections["audit"]) == min(20, t["audit_logs"].count())


def test_dashboard_lists_equal_their_reports(spark, odd):
    t = read_tables(spark, odd, TABLES)
    board = pages.user_dashboard(t["users"], t["portfolios"], t["holdings"], t["assets"],
                                 t["market_news"], t["market_news_assets"], t["trade_requests"],
                                 t["trade_ledger"]).collect()
    portfolios = t["portfolios"].join(t["users"], "user_id", "left_semi")   # others are on nobody's dashboard
    owned = {(r.portfolio_id, r.name): r.cost_basis
             for r in V.portfolio_cost_basis(portfolios, t["holdings"]).collect()}
    assert {(r.portfolio_id, r.portfolio_name): r.portfolio_cost for r in board if r.portfolio_id is not None} == owned
    marked = sorted((r.portfolio_id, r.asset_id, r.total_holding_value)
                    for r in V.holding_metrics(t["holdings"], t["assets"], portfolios).collect())
    assert sorted((r.portfolio_id, p.asset_id, p.total_holding_value) for r in board for p in r.positions or []) == marked
    symbols = {r.news_id: r.related_asset_symbols for r in
               R.news_with_symbols(t["market_news"], t["market_news_assets"], t["assets"]).collect()}
    assert all(symbols[story.news_id] == story.related_asset_symbols for story in board[0].latest_news)
    assert {r.user_id for r in board} == {r.user_id for r in t["users"].collect()}
    tops = {}
    for r in V.top_holdings(t["holdings"], t["assets"], t["portfolios"]).collect():
        tops.setdefault(r.user_id, []).append((r.rank, r.portfolio_id, r.symbol, r.value))
    trades = {}
    for r in R.recent_transactions(t["trade_ledger"], t["portfolios"], t["assets"]).collect():
        trades.setdefault(r.user_id, []).append((r.rank, r.transaction_id))
    pnl = {r.user_id: r.total_pl for r in
           V.user_pnl(t["users"], t["portfolios"], t["holdings"], t["assets"]).collect()}
    for row in board:
        assert [tuple(x) for x in (row.top_holdings or [])] == sorted(tops.get(row.user_id, []))
        assert [(x["rank"], x["transaction_id"]) for x in (row.recent_trades or [])] == \
            sorted(trades.get(row.user_id, []))
        assert row.total_pl == pnl[row.user_id]
        assert len(row.latest_news) == min(5, t["market_news"].count())


def test_adhoc_query_equals_its_operators(spark, small):
    found = {r.risk_profile: r.positions for r in pages.adhoc_sql_job(spark, small).collect()}
    t = read_tables(spark, small, TABLES)
    risky = K.concentration_risk(t["holdings"], t["assets"], t["portfolios"], t["users"])
    assert found and found == {r.risk_profile: r["count"] for r in risky.groupBy("risk_profile").count().collect()}
