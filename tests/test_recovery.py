"""Restarts, wide ids and contested sign-ups. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.operators import  reports
from ledgerlake.plans.snapshots import incremental_update
from ledgerlake.session import new_work_dir
from ledgerlake.sources.keyed import KeyedTable, latest_version
from ledgerlake.sources.tables import read_table

T0 = datetime(2025, 1, 1)
LEDGER = ("transaction_id long, request_id long, portfolio_id long, asset_id long, type_id int, "
          "quantity decimal(15,4), price_per_unit decimal(15,2), transaction_date timestamp_ntz")
HOLDINGS = "portfolio_id long, asset_id long, quantity decimal(15,4), average_buy_price decimal(15,2)"


NUMBERS = StructType([StructField("id", LongType()), StructField("value", LongType())])


def test_a_batch_counts_once_and_a_half_finished_one_not_at_all(spark):
    sink = new_work_dir(spark, "test_half")
    spark.range(5).selectExpr("id", "0L as value").write.parquet(f"{sink}/batches/stopped")   # files, but never finished
    table = KeyedTable(spark, sink, NUMBERS, ["id"])
    table.put(spark.range(10).selectExpr("id", "1L as value"), 0)
    for again in (table, KeyedTable(spark, sink, NUMBERS, ["id"])):   # a retry, and one after a restart
        again.put(spark.range(12).selectExpr("id", "2L as value"), 0)
        assert sorted(map(tuple, again.read().collect())) == [(number, 1) for number in range(10)]


def test_keyed_tables_keep_few_parts_and_the_newest_rows(spark):
    table = KeyedTable(spark, new_work_dir(spark, "test_keyed"), NUMBERS, ["id"])
    assert table.read().count() == 0
    want = {}
    for batch in range(12):
        rows = {number: batch for number in range(0, 64 if batch == 0 else 6, batch % 3 + 1)}
        want |= rows
        table.put(spark.createDataFrame(list(rows.items()), NUMBERS), batch)
    assert {row.id: row.value for row in table.read().collect()} == want
    assert len(table.record["parts"]) <= 4 and latest_version(spark, f"{table.folder}/log") == (12, table.record)
    assert {row.id for row in table.read(spark.range(3, 5)).collect()} == {3, 4}


def test_values_of_earlier_runs_stand(spark):
    store = new_work_dir(spark, "test_values")
    assets = spark.createDataFrame([(1, "A", Decimal(10), "Equity")],
                                   "asset_id long, symbol string, current_price decimal(15,2), asset_type string")
    owners = spark.createDataFrame([(1, Decimal(0)), (2, Decimal(0))], "portfolio_id long, total_value decimal(15,2)")
    trades = [(1, None, 1, 1, 1, Decimal(5), Decimal(10), T0), (2, None, 2, 1, 1, Decimal(3), Decimal(10), T0)]
    for upto in (1, 2):
        out = incremental_update(spark, spark.createDataFrame([], HOLDINGS), spark.createDataFrame(trades[:upto], LEDGER),
                                 assets, owners, store)
    assert {row.portfolio_id: row.total_value for row in out.collect()} == {1: 50, 2: 30}


def test_a_late_ledger_page_sorts_no_whole_ledger_in_one_task(spark, small):
    tables = [read_table(spark, small, name) for name in ("trade_ledger", "portfolios", "assets")]
    page = reports.ledger_page(*tables, page=30)
    assert "TakeOrderedAndProject" in page._jdf.queryExecution().executedPlan().toString()
    assert [row.position for row in page.collect()] == list(range(1451, 1501))
