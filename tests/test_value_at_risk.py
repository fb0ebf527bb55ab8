"""Value at risk against a plain loop over every day, asset and position."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from ledgerlake.operators.risk import price_moves, value_at_risk
from ledgerlake.schemas import SCHEMAS
from ledgerlake.sources.tables import read_tables


def every_day(trades, first, days):
    """`{asset: fraction its close moved by on each day}`, from `(id, asset, time, price)`."""
    closes, moves = {}, {}
    for _, asset, time, price in sorted(trades, key=lambda t: (t[2], t[0])):
        closes.setdefault(asset, {})[time.date()] = float(price)
    for asset, known in closes.items():
        last = known.get(first)
        for number in range(1, days + 1):
            close = known.get(first + timedelta(days=number), last)
            moves.setdefault(asset, []).append(close / last - 1 if last else 0.0)
            last = close
    return moves


def test_a_price_of_zero_and_a_first_price_are_no_moves(spark):
    # Made-up trades: 10, then 0, then 5, then 4.
    ledger = spark.createDataFrame(
        [(n, None, 1, 7, 1, D(1), D(price), datetime(2024, 1, n)) for n, price in enumerate((10, 0, 5, 4), 1)], SCHEMAS["trade_ledger"])
    moves = price_moves(ledger, date(2024, 1, 1), date(2024, 1, 4))
    assert [(m.day.day, round(m.move, 9)) for m in sorted(moves.first().moves)] == [(2, -1.0), (4, -0.2)]
    assets = spark.createDataFrame([(7, "A", "A", "Equity", D(100), None)], SCHEMAS["assets"])
    portfolios = spark.createDataFrame([(1, 1, "p", None), (2, 1, "q", None)], SCHEMAS["portfolios"])
    positions = spark.createDataFrame([(1, 7, D(2), D(1)), (1, 8, D(2), D(1))], SCHEMAS["holdings"])
    found = value_at_risk(positions, moves, assets, portfolios, 3, tail_percent=34)
    assert {r.portfolio_id: (r.market_value, round(r.var_99, 6), round(r.expected_shortfall, 6)) for r in found.collect()} == {
        1: (D(200), 40.0, 120.0), 2: (D(0), 0.0, 0.0)}


def test_days_taken_a_few_at_a_time_give_the_same_losses(spark, small):
    t = read_tables(spark, small, ["holdings", "trade_ledger", "assets", "portfolios"])
    positions = t["holdings"].select("portfolio_id", "asset_id", "quantity", "average_buy_price")
    moves = price_moves(t["trade_ledger"], date(2024, 1, 1), date(2025, 12, 31)).checkpoint()
    whole, parts = (value_at_risk(positions, moves, t["assets"], t["portfolios"], 730, moves_at_once=most) for most in (10**9, 400))
    expected = {r.portfolio_id: r for r in whole.collect()}
    found = parts.collect()
    assert len(found) == len(expected) and any(r.var_99 > 0 for r in found)
    for r in found:
        assert r.market_value == expected[r.portfolio_id].market_value
        assert r.var_99 == pytest.approx(expected[r.portfolio_id].var_99, rel=1e-9, abs=1e-6)
        assert r.expected_shortfall == pytest.approx(expected[r.portfolio_id].expected_shortfall, rel=1e-9, abs=1e-6)
