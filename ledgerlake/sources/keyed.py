"""Keyed tables that change a little at a time, without rewriting them.

A table is a list of parts, oldest first; each part holds at most one row
for a key, and the newest row of a key counts. A change is a new part. Parts
are merged once the newer ones hold half as many rows as the one before, so
there are never more than a few, and every row is rewritten only as often as
the table has doubled.

Which parts make up a table is told by a version log: version N is one small
record named by its number, so neither a writer nor a reader has to go
through earlier ones. One writer at a time may add versions.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_keyed(spark: SparkSession, parts: list[dict], schema: StructType, keys: list[str],
               only: DataFrame | None = None) -> DataFrame:
    """The present rows of a table, or those whose columns match a row of ``only``."""
    if not parts:
        return spark.createDataFrame([], schema)
    ages = [spark.read.schema(schema).parquet(part["path"]).withColumn("_age", F.lit(age))
            for age, part in enumerate(parts)]
    if only is not None:
        ages = [part.join(only, only.columns, "left_semi") for part in ages]
    if len(ages) == 1:
        return ages[0].drop("_age")
    values = [name for name in schema.names if name not in keys]
    newest = reduce(DataFrame.unionByName, ages).groupBy(*keys).agg(F.max_by(F.struct(*values), "_age").alias("_row"))
    return newest.select(*(F.col(name) if name in keys else F.col(f"_row.{name}") for name in schema.names))


def add_part(spark: SparkSession, parts: list[dict], path: str, schema: StructType, keys: list[str],
             merged: str) -> list[dict]:
    """``parts`` with the rows stored at ``path`` as the newest; merged parts go to new folders in ``merged``."""
    parts = [*parts, {"path": path, "rows": spark.read.parquet(path).count()}]
    first = len(parts) - 1
    while first and parts[first - 1]["rows"] <= 2 * sum(part["rows"] for part in parts[first:]):
        first -= 1
    if first == len(parts) - 1:
        return parts
    target = f"{merged}/{uuid.uuid4().hex}"
    read_keyed(spark, parts[first:], schema, keys).write.parquet(target)
    return [*parts[:first], {"path": target, "rows": spark.read.parquet(target).count()}]


def read_version(spark: SparkSession, log: str, version: int) -> dict | None:
    """The record of one version, or None if there is none."""
    try:
        row = spark.read.text(f"{log}/{version}").first()
    except AnalysisException:
        return None
    return json.loads(row.value) if row else None


def add_version(spark: SparkSession, log: str, version: int, record: dict) -> None:
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("append").text(f"{log}/{version}")


def latest_version(spark: SparkSession, log: str) -> tuple[int, dict]:
    """Number and record of the newest version; 0 and an empty record before the first.

    Versions count up from 1 without gaps, so the newest is found by doubling
    and halving, in a number of reads that grows with the logarithm.
    """
    low, record, step = 0, {}, 1
    while found := read_version(spark, log, low + step):
        low, record, step = low + step, found, 2 * step
    while step > 1:
        step //= 2
        if found := read_version(spark, log, low + step):
            low, record = low + step, found
    return low, record


class KeyedTable:
    """A keyed table of its own, filled by numbered batches that each count once."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, keys: list[str]):
        self.spark, self.folder, self.schema, self.keys = spark, folder, schema, keys
        self.version, self.record = latest_version(spark, f"{folder}/log")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        return read_keyed(self.spark, self.record.get("parts", []), self.schema, self.keys, only)

    def done(self, batch_id: int) -> bool:
        return batch_id <= self.record.get("batch_id", -1)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of a batch, unless it was already put."""
        if self.done(batch_id):
            return
        path = f"{self.folder}/batches/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(path)
        parts = add_part(self.spark, self.record.get("parts", []), path, self.schema, self.keys, f"{self.folder}/merged")
        self.version, self.record = self.version + 1, {"batch_id": batch_id, "parts": parts}
        add_version(self.spark, f"{self.folder}/log", self.version, self.record)
