"""Ranks and pages against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from ledgerlake.operators.reports import ledger_page
from ledgerlake.schemas import SCHEMAS


def test_every_ledger_page_equals_a_slice_of_the_sorted_ledger(spark):
    random_ = random.Random(1)
    start = datetime(2025, 3, 1, 23, 50)
    rows = [(tx, None if tx % 3 else tx, random_.randint(1, 3), random_.randint(1, 3), random_.choice([1, 2, 3]), Decimal(1), Decimal(2),
             None if tx % 20 == 0 else start + timedelta(minutes=random_.choice([0, 0, 1, 20, 3000]), seconds=random_.randint(0, 3)))
            for tx in range(1, 200)]
    ledger = spark.createDataFrame(rows + rows[::9], SCHEMAS["trade_ledger"])
    portfolios = spark.createDataFrame([(1, "one"), (2, "two")], "portfolio_id long, name string")
    assets = spark.createDataFrame([(1, "A"), (3, "C")], "asset_id long, symbol string")
    wanted = sorted((row for row in rows if row[2] < 3 and row[3] != 2 and row[4] < 3),
                    key=lambda row: (row[7] is None, -(row[7] or start).timestamp(), -row[0]))
    for page in (1, 2, 4, 1 + len(wanted) // 15, 100):
        found = [(row.position, row.transaction_id, row.symbol) for row in ledger_page(ledger, portfolios, assets, page, 15).collect()]
        assert found == [(place + 1, row[0], {1: "A", 3: "C"}[row[3]]) for place, row in enumerate(wanted)][(page - 1) * 15 : page * 15]


def test_only_the_minutes_of_a_page_are_sorted(spark):
    start = datetime(2025, 1, 1)
    ledger = spark.createDataFrame([(tx, None, 1, 1, 1, Decimal(1), Decimal(2), start + timedelta(minutes=10 * tx)) for tx in range(1000)],
                                   SCHEMAS["trade_ledger"])
    page = ledger_page(ledger, spark.createDataFrame([(1, "one")], "portfolio_id long, name string"),
                       spark.createDataFrame([(1, "A")], "asset_id long, symbol string"), page=50, per_page=10)
    assert [row.transaction_id for row in page.collect()] == list(range(509, 499, -1))
    assert "TakeOrderedAndProject(limit=10," in page._jdf.queryExecution().executedPlan().toString()
