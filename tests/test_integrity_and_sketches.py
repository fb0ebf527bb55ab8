"""Planted integrity violations are found, and sketches stay within bounds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators import integrity as I
from ledgerlake.operators import sketches as S
from ledgerlake.schemas import CORE_TABLES, SCHEMAS
from ledgerlake.sources.tables import read_table, read_tables

D = Decimal
T0 = datetime(2025, 1, 1)


def tables(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in CORE_TABLES}


def planted(spark):
    # Made-up rows, each breaking one rule on purpose.
    return tables(
        spark,
        users=[(1, "Zoë", "z@x.test", "h", 1, None), (2, "ZOE", "y@x.test", "h", 7, None),
               (3, "x" * 51, "Z@X.TEST", "h", 2, None)],
        assets=[(1, "A.NS", "A", "Equity", D("-1.00"), None), (2, "B.NS", "B", "Equity", D("1.00"), None)],
        portfolios=[(1, 1, "p", None), (2, 99, "q", None)],
        holdings=[(1, 1, D("-1"), D("1.00")), (1, 5, D("1"), D("1.00"))],
        trade_requests=[(1, 1, 1, 1, 3, D("0"), D("1.00"), 9, None, None)],
        trade_ledger=[(1, 1, 1, 1, 1, D("1"), D("1.00"), T0), (1, 1, 1, 1, 1, D("1"), D("1.00"), T0),
                      (2, 7, 1, 1, 1, D("1"), D("1.00"), T0), (3, 7, 1, 1, 2, D("1"), D("1.00"), T0)],
    )


def test_row_rules(spark):
    got = {tuple(r) for r in I.check_rows(planted(spark)).collect()}
    assert got == {("users", "2", "role_id", "RANGE"), ("users", "3", "username", "LENGTH"),
                   ("assets", "1", "current_price", "RANGE"), ("holdings", "1:1", "quantity", "RANGE"),
                   ("trade_requests", "1", "type_id", "RANGE"), ("trade_requests", "1", "quantity", "RANGE"),
                   ("trade_requests", "1", "status_id", "RANGE")}


def test_unique_keys_ignore_case_and_accents(spark):
    got = {tuple(r) for r in I.check_unique(planted(spark)).collect()}
    assert got == {("users", "username", "ZOE", 2), ("users", "email", "Z@X.TEST", 2),
                   ("trade_ledger", "transaction_id", "1", 2), ("trade_ledger", "request_id", "1", 2),
                   ("trade_ledger", "request_id", "7", 2)}


def test_foreign_keys(spark):
    got = {tuple(r) for r in I.check_foreign_keys(planted(spark)).collect()}
    assert got == {("portfolios", "user_id", 99, 1), ("holdings", "asset_id", 5, 1),
                   ("trade_ledger", "request_id", 7, 2), ("users", "role_id", 7, 1),
                   ("trade_requests", "type_id", 3, 1), ("trade_requests", "status_id", 9, 1)}


def test_cascade_delete_of_a_user(spark):
    t = tables(spark,
               users=[(1, "a", "a@x", "h", 2, None), (2, "b", "b@x", "h", 2, None)],
               portfolios=[(10, 1, "p", None), (20, 2, "q", None)],
               holdings=[(10, 1, D("1"), D("1.00")), (20, 1, D("1"), D("1.00"))],
               trade_requests=[(100, 1, 20, 1, 1, D("1"), D("1.00"), 2, None, None)],
               trade_ledger=[(1, 100, 20, 1, 1, D("1"), D("1.00"), T0),
                             (2, None, 10, 1, 1, D("1"), D("1.00"), T0)],
               audit_logs=[(1, 1, "note", T0), (2, 2, "note", T0)])
    new, report = I.cascade_delete(t, "users", t["users"].where("user_id = 1").select("user_id"))
    assert [r.user_id for r in new["users"].collect()] == [2]
    assert [r.portfolio_id for r in new["portfolios"].collect()] == [20]
    assert [r.portfolio_id for r in new["holdings"].collect()] == [20]
    assert new["trade_requests"].count() == 0
    # The request made by user 1 on portfolio 20 is gone, so its trade loses the link.
    assert [(r.transaction_id, r.request_id) for r in new["trade_ledger"].collect()] == [(1, None)]
    assert [r.log_id for r in new["audit_logs"].collect()] == [2]
    counts = {r.table_name: (r.rows_before, r.rows_after, r.refs_nulled) for r in report.collect()}
    assert counts["trade_ledger"] == (2, 1, 1)


def test_refuses_to_delete_lookup_codes(spark):
    try:
        I.cascade_delete({}, "user_roles", spark.range(1))
    except I.RefusedDelete:
        return
    raise AssertionError("lookup delete was not refused")


def test_approximate_counts_within_bounds(spark, small, odd):
    for root in (small, odd):
        led = read_table(spark, root, "trade_ledger")
        exact = {r[0]: r[1] for r in led.groupBy("asset_id")
                 .agg(F.count_distinct("portfolio_id")).collect()}
        for r in S.approx_asset_traders(led).collect():
            assert abs(r.traders - exact[r.asset_id]) <= max(2, 0.05 * exact[r.asset_id])
        exact_days = {r[0]: r[1] for r in led.where("transaction_date is not null")
                      .groupBy(F.to_date("transaction_date")).agg(F.count_distinct("portfolio_id")).collect()}
        got = {r.day: r.portfolios for r in S.approx_active_portfolios_by_day(led).collect()}
        assert set(got) == set(exact_days)
        assert all(abs(got[d] - exact_days[d]) <= max(2, 0.05 * exact_days[d]) for d in got)


def test_quantiles_are_notionals_of_the_right_rank(spark, small):
    t = read_tables(spark, small, ["trade_ledger", "assets"])
    got = {r.asset_type: (r.p50, r.p99) for r in S.notional_quantiles(t["trade_ledger"], t["assets"]).collect()}
    rows = (t["trade_ledger"].dropDuplicates(["transaction_id"])
            .join(t["assets"], "asset_id")
            .select("asset_type", (F.col("quantity") * F.col("price_per_unit")).cast("double").alias("n"))
            .collect())
    groups: dict[str, list[float]] = {}
    for r in rows:
        groups.setdefault(r.asset_type.lower(), []).append(r.n)
    for spelling, (p50, p99) in got.items():
        values = sorted(groups[spelling.lower()])
        n = len(values)
        for q, v in ((0.5, p50), (0.99, p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_valid_rows_and_first_of_each_key(spark):
    t = planted(spark)
    assert sorted(r.user_id for r in I.valid_rows(t["users"], "users").collect()) == [1]
    led = t["trade_ledger"].unionByName(spark.createDataFrame(
        [(9, None, 1, 1, 1, D("1"), D("1.00"), T0), (8, None, 1, 1, 1, D("1"), D("1.00"), T0)],
        SCHEMAS["trade_ledger"]))
    kept = I.keep_first(led, ["request_id"], "transaction_id")
    assert sorted((r.request_id, r.transaction_id) for r in kept.collect()
                  if r.request_id is not None) == [(1, 1), (7, 2)]
    assert sorted(r.transaction_id for r in kept.collect() if r.request_id is None) == [8, 9]


def test_typed_read_refuses_a_file_with_other_types(spark):
    from ledgerlake.session import new_work_dir
    from ledgerlake.sources.tables import SchemaMismatch

    root = new_work_dir(spark, "test_schema")
    # role_id written as a string instead of an int.
    spark.createDataFrame([(1, "a", "a@x", "h", "1", None)],
                          "user_id long, username string, email string, password_hash string, "
                          "role_id string, created_at timestamp_ntz") \
        .write.parquet(f"{root}/users.parquet")
    try:
        read_table(spark, root, "users", check=True)
    except SchemaMismatch:
        return
    raise AssertionError("a mismatched file was accepted")


def test_rows_without_a_link_spread_over_all_tasks(spark):
    trades = spark.range(4000).select(F.col("id").alias("transaction_id"), F.when(F.col("id") % 100 == 0, F.col("id")).alias("request_id"))
    requests = spark.range(0, 2000, 100).select(F.col("id").alias("request_id"), F.lit(True).alias("hit"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = I.look_up(trades, "request_id", requests).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.transaction_id, r.request_id, r.hit) for r in rows if r.hit) == [(k, k, True) for k in range(0, 2000, 100)]
    assert len(rows) == 4000
    assert max(Counter(r.task for r in rows).values()) < 1000
