"""Loading with constraints on, against a loop that inserts one row after the other."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import loading
from ledgerlake.operators.integrity import FOREIGN_KEYS, ROW_RULE_TABLES, UNIQUE_KEYS, breaks_rules
from ledgerlake.plans.maintenance import load_constrained
from ledgerlake.schemas import CORE_TABLES, SCHEMAS, key_columns
from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import read_tables


def plain(value):
    if not isinstance(value, str):
        return value
    return "".join(c for c in unicodedata.normalize("NFD", value) if not unicodedata.combining(c)).casefold()


def insert_all(tables):
    loaded, refused = {}, Counter()
    for name, rows in tables.items():
        taken, kept = set(), []
        broken = breaks_rules(name) if name in ROW_RULE_TABLES else F.lit(False)
        for row in sorted(rows.withColumn("_broken", broken).collect(), key=lambda r: (r[0] is not None, r[0] or 0)):
            held = {(tuple(key), tuple(plain(row[c]) for c in key)) for table, key in UNIQUE_KEYS
                    if table == name and all(row[c] is not None for c in key)}
            lacks = any(row[column] is not None and row[column] not in loaded[parent][1]
                        for table, column, parent, _ in FOREIGN_KEYS if table == name)
            reason = "RULE" if row._broken else "KEY" if held & taken else "REFERENCE" if lacks else None
            if reason:
                refused[name, ":".join(str(row[c]) for c in key_columns(name)), reason] += 1
            else:
                taken |= held
                kept.append(tuple(row)[:-1])
        loaded[name] = kept, {row[0] for row in kept}
    return {name: Counter(kept) for name, (kept, _) in loaded.items()}, refused


def check(spark, tables):
    out = new_work_dir(spark, "test_load")
    found = {tuple(row)[:3]: row.n_rows for row in load_constrained(spark, tables, out).collect()}
    loaded, refused = insert_all(tables)
    assert found == dict(refused)
    assert sorted(os.listdir(out)) == ["quarantine", "tables"]   # no other copy of the rows is stored
    again = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{out}/tables/{name}") for name in tables}
    assert {name: Counter(tuple(row) for row in rows.collect()) for name, rows in again.items()} == loaded
    return again, found


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_stored_tables_load_as_row_by_row(spark, data_root, dataset):
    again, found = check(spark, read_tables(spark, os.path.join(data_root, dataset), CORE_TABLES))
    assert {reason for _, _, reason in found} == {"RULE", "KEY", "REFERENCE"}
    if dataset == "odd":   # what has been loaded breaks no constraint
        assert load_constrained(spark, again, new_work_dir(spark, "test_load")).count() == 0


def test_refused_rows_leave_their_values_to_later_ones(spark):
    # Made-up users: each shares its name or e-mail with the one before, so every second one loads.
    users = [(n, f"Name{(n + 1) // 2}", f"m{n // 2}@x.test".upper() if n % 3 else f"m{n // 2}@x.test", "h", 2, None) for n in range(1, 40)]
    tables = {"users": users + users[:3], "portfolios": [(n, n, "p", None) for n in range(1, 42)]}
    _, found = check(spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()})
    assert found["users", "2", "KEY"] == 2 and ("users", "3", "KEY") in found and found["portfolios", "2", "REFERENCE"] == 1


def test_empty_tables(spark):
    check(spark, {name: spark.createDataFrame([], SCHEMAS[name]) for name in CORE_TABLES})


def test_few_repeated_rows_leave_the_others_in_place(spark, monkeypatch):
    users = spark.createDataFrame([(n, f"name{n % 50}", f"m{n}@x.test", "h", 2, None) for n in range(1, 60)], SCHEMAS["users"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # sizes are not what decides here
    try:
        plan = loading.judge_rows("users", users, {})._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(loading, "FEW_ROWS", 0)   # many repeated rows are joined the other way, with the same result
    check(spark, {"users": users})


def test_rows_stay_in_place_to_learn_of_missing_parents(spark, monkeypatch):
    # Made-up portfolios: some of an owner who does not exist, one stored twice.
    owners = [(n, f"name{n}", f"m{n}@x.test", "h", 2, None) for n in range(1, 20)]
    held = [(n, n % 25, "p", None) for n in range(1, 60)]
    tables = {"users": spark.createDataFrame(owners, SCHEMAS["users"]), "portfolios": spark.createDataFrame(held + held[:1], SCHEMAS["portfolios"])}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # sizes are not what decides here
    try:
        plan = loading.judge_rows("portfolios", tables["portfolios"], tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "missing_0" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr(loading, "FEW_ROWS", 0)   # many missing parents are joined the other way, with the same result
    check(spark, tables)
