"""Month-end history and the closing of a day against the jobs they are made of."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.market import portfolio_value_history
from ledgerlake.plans import maintenance, reports
from ledgerlake.sources.tables import read_tables


def test_later_trades_leave_earlier_months_alone(spark, small):
    t = read_tables(spark, small, ["holdings", "trade_ledger", "portfolios"])
    until = t["trade_ledger"].where("transaction_date < '2024-07-01'")
    some, every = (portfolio_value_history(t["holdings"], ledger, t["portfolios"], date(2024, 1, 1), 6)
                   for ledger in (until, t["trade_ledger"]))
    assert some.exceptAll(every).count() == 0 and some.count() == every.count()


def test_closing_a_day_agrees_with_settlement_and_tickets(spark, small):
    day = maintenance.close_trading_day(spark, small).cache()
    settled = maintenance.settle_requests(spark, small).groupBy("outcome").count().collect()
    counts = {row.outcome: row["count"] for row in settled}
    t = read_tables(spark, small, ["portfolios", "trade_requests"])
    accepted = maintenance.submit_requests(spark, small).where("outcome = 'ACCEPTED'").count()
    known = t["trade_requests"].join(t["portfolios"], "portfolio_id", "left_semi").where("status_id = 1").count()
    sums = day.agg(*(F.sum(name).alias(name) for name in day.columns)).first()
    assert day.count() == t["portfolios"].count()
    assert (sums.n_approved, sums.n_rejected) == (counts["APPROVED"], counts["REJECTED"])
    assert sums.n_pending == known - sums.n_approved - sums.n_rejected + accepted
    assert sums.total_value > 0 and sums.n_positions > 0


def test_news_impact_counts_each_trade_once(spark, odd):
    t = read_tables(spark, odd, ["market_news", "market_news_assets", "trade_ledger"])
    trades: dict[int, dict] = {}
    for r in t["trade_ledger"].where("transaction_date is not null").collect():
        trades.setdefault(r.asset_id, {})[r.transaction_id] = (r.transaction_date, r.quantity * r.price_per_unit)
    published = {r.news_id: r.published_at for r in t["market_news"].collect() if r.published_at}
    links = [(r.news_id, r.asset_id) for r in t["market_news_assets"].collect()]
    assert len(links) > len(set(links))
    want = {}
    for news, asset in set(links):
        if news in published:
            gaps = [(when - published[news], value) for when, value in trades.get(asset, {}).values()]
            before = [value for gap, value in gaps if timedelta(days=-1) <= gap < timedelta(0)]
            after = [value for gap, value in gaps if timedelta(0) <= gap < timedelta(days=1)]
            want[news, asset] = (len(before), sum(before), len(after), sum(after))
    found = [tuple(row) for row in reports.news_trade_impact(spark, odd).collect()]
    assert len(found) == len(want) and {row[:2]: row[2:] for row in found} == want
