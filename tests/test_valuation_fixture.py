"""A small hand-checkable book: ten assets, two users, one two-position portfolio."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlake.operators import reports as R
from ledgerlake.operators import risk as K
from ledgerlake.operators import valuation as V
from ledgerlake.schemas import SCHEMAS

D = Decimal
AS_OF = datetime(2026, 1, 1)
PRICES = ["2950.45", "3912.00", "1422.30", "1085.60", "1488.90", "1125.10", "742.00", "895.00",
          "3450.00", "428.15"]


@pytest.fixture(scope="module")
def book(spark):
    # Made-up accounts and symbols for the test.
    t = {
        "assets": [(i + 1, f"SYM{i + 1}.NS", f"Asset {i + 1}", "Equity", D(p), None)
                   for i, p in enumerate(PRICES)],
        "users": [(1, "root", "root@x.test", "h", 1, None), (2, "trader", "t@x.test", "h", 2, None)],
        "portfolios": [(1, 1, "House", D("0.00")), (2, 2, "Growth", D("250000.00"))],
        "holdings": [(2, 1, D("50"), D("2900.00")), (2, 3, D("100"), D("1400.00"))],
        "trade_ledger": [],
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in t.items()}


def test_marks_cost_and_live_values(book):
    h, a, p, u = book["holdings"], book["assets"], book["portfolios"], book["users"]
    metrics = {r.asset_id: (r.total_holding_value, round(r.pl_percentage, 6))
               for r in V.holding_metrics(h, a, p).collect()}
    assert metrics == {1: (D("147522.500000"), 1.739655), 3: (D("142230.000000"), 1.592857)}
    assert {r.portfolio_id: r.cost_basis for r in V.portfolio_cost_basis(p, h).collect()} == {
        1: D("0"), 2: D("285000")}
    live = V.portfolio_market_value(p, h, a)
    assert {r.portfolio_id: r.total_value for r in live.collect()} == {1: D("0.00"), 2: D("289752.50")}
    stored = V.portfolio_value_stats(p).first()
    assert (stored.max_val, stored.avg_val) == (D("250000.00"), 125000.0)
    fresh = V.portfolio_value_stats(live).first()
    assert (fresh.max_val, fresh.avg_val) == (D("289752.50"), 144876.25)


def test_user_results_and_labels(book):
    args = (book["users"], book["portfolios"], book["holdings"], book["assets"])
    pnl = {r.user_id: (r.total_pl, round(r.perf_pct, 6)) for r in V.user_pnl(*args).collect()}
    assert pnl == {1: (D("0"), 0.0), 2: (D("4752.5"), 1.667544)}
    labels = {r.user_id: (r.market_sentiment, r.performance_status)
              for r in V.user_performance(*args).collect()}
    assert labels == {1: ("BEARISH", "NOMINAL"), 2: ("BULLISH", "NOMINAL")}


def test_rankings_and_concentration(book):
    p, u, h, a = book["portfolios"], book["users"], book["holdings"], book["assets"]
    ranks = {r.portfolio_id: (r.global_rank, r.user_internal_rank)
             for r in K.portfolio_rankings(p, u, h, a).collect()}
    assert ranks == {2: (1, 1), 1: (2, 1)}
    risk = {r.asset_id: (round(r.concentration_pct, 6), r.risk_profile)
            for r in K.concentration_risk(h, a, p, u).collect()}
    assert risk == {1: (0.509133, "CRITICAL"), 3: (0.490867, "CRITICAL")}


def test_price_scenarios(book):
    a = book["assets"]
    for scenario, want in [("BLACK_SWAN", "1208.96"), ("TECH_BOOM", "1706.76"),
                           ("RECOVERY", "1493.42"), ("SIDEWAYS", "1422.30")]:
        row = K.price_shock(a, scenario, AS_OF).where("asset_id = 3").first()
        assert row.current_price == D(want)
        assert row.last_updated == (None if scenario == "SIDEWAYS" else AS_OF)


def test_asset_and_portfolio_lists(book):
    a, h, p, u, led = (book["assets"], book["holdings"], book["portfolios"], book["users"],
                       book["trade_ledger"])
    assert [r.asset_id for r in R.above_mean_assets(a).collect()] == [2, 9, 1]
    popularity = {r.asset_id: (r.watch_count, r.sentiment) for r in V.asset_popularity(a, h).collect()}
    assert popularity[1] == (1, "STAGNANT") and popularity[3] == (1, "STAGNANT")
    assert all(s == "STAGNANT" for _, s in popularity.values())
    assert {r.portfolio_id for r in R.stagnant_portfolios(p, u, led, AS_OF).collect()} == {1, 2}


def test_threshold_boundaries(spark):
    # Made-up positions sitting exactly on each threshold.
    assets = spark.createDataFrame([(1, "A", "A", "Equity", D("1.00"), None),
                                    (2, "B", "B", "Equity", D("1.00"), None)], SCHEMAS["assets"])
    users = spark.createDataFrame([(1, "u", "u@x", "h", 2, None)], SCHEMAS["users"])
    portfolios = spark.createDataFrame([(1, 1, "p", None), (2, 1, "q", None)], SCHEMAS["portfolios"])
    holdings = spark.createDataFrame([(1, 1, D("40"), D("1.00")), (1, 2, D("60"), D("1.00")),
                                      (2, 1, D("0"), D("1.00"))], SCHEMAS["holdings"])
    risk = {(r.portfolio_id, r.asset_id): (r.concentration_pct, r.risk_profile)
            for r in K.concentration_risk(holdings, assets, portfolios, users).collect()}
    assert risk[(1, 1)] == (0.4, "STABLE") and risk[(1, 2)][1] == "CRITICAL"
    assert risk[(2, 1)] == (None, "STABLE")
    ledger = spark.createDataFrame(
        [(1, None, 1, 1, 1, D("1000000"), D("1.00"), AS_OF),
         (2, None, 1, 1, 2, D("1000000.0001"), D("1.00"), datetime(2025, 12, 2))],
        SCHEMAS["trade_ledger"])
    assert [r.transaction_id for r in R.high_value_trades(ledger, portfolios, users).collect()] == [2]
    # A trade exactly thirty days before the as-of time leaves the portfolio stagnant.
    stagnant = {r.portfolio_id for r in R.stagnant_portfolios(
        portfolios, users, ledger.where("transaction_id = 2"), AS_OF).collect()}
    assert stagnant == {1, 2}


def test_concentration_against_stored_values(book):
    p, u, h, a = book["portfolios"], book["users"], book["holdings"], book["assets"]
    risk = {r.asset_id: (round(r.concentration_pct, 6), r.risk_profile)
            for r in K.concentration_risk(h, a, p, u, basis="stored").collect()}
    assert risk == {1: (0.59009, "CRITICAL"), 3: (0.56892, "CRITICAL")}


def test_symbol_patterns_ignore_case(spark):
    # Made-up symbols in mixed case.
    assets = spark.createDataFrame([(1, "ABC.NS", "A", "Equity", D("1.00"), None),
                                    (2, "abd.ns", "B", "Equity", D("1.00"), None),
                                    (3, "ABC.BO", "C", "Equity", D("1.00"), None),
                                    (4, "XNS", "D", "Equity", D("1.00"), None)], SCHEMAS["assets"])
    for pattern in ("%.NS", "%.ns", "%.Ns"):
        assert sorted(r.asset_id for r in R.asset_universe(assets, pattern).collect()) == [1, 2]
    assert sorted(r.asset_id for r in R.asset_universe(assets, "ab_.%").collect()) == [1, 2, 3]
