"""Typed reads of the system's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import ALL_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file whose columns or types differ from the declared ones."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               check: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    The declared schema is passed to the reader, so nothing is inferred and
    column pruning and filter push-down reach the Parquet scan. With
    ``check=True`` the file's own footer schema is compared first and a
    mismatch refuses the whole file.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        stored = spark.read.parquet(path).schema
        declared = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        found = [(f.name, f.dataType.simpleString()) for f in stored.fields]
        if declared != found:
            raise SchemaMismatch(f"{name}: expected {declared}, found {found}")
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, root: str,
                names: list[str] | None = None) -> dict[str, DataFrame]:
    """Lazily read several tables; nothing is scanned until an action."""
    return {n: read_table(spark, root, n) for n in (names or ALL_TABLES)}


def distinct_ledger(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """The ledger with repeated rows stored once.

    Repeated ledger rows are identical copies, so ``transaction_id`` alone
    identifies them. The shuffle is on a near-unique key, so it has no hot
    partition however skewed portfolios or assets are. ``distinct=True``
    declares the input already free of repeats (a ledger store read with
    ``read_ledger_store``) and skips the shuffle.
    """
    return ledger if distinct else ledger.dropDuplicates(["transaction_id"])


LEDGER_COLUMNS = [f.name for f in SCHEMAS["trade_ledger"].fields]


def read_ledger_store(spark: SparkSession, path: str) -> DataFrame:
    """A ledger store (one row per transaction, partitioned by trade month).

    Filters on ``month`` prune partitions; pass the result to ledger
    reports with ``distinct=True``.
    """
    return spark.read.parquet(path).select(*LEDGER_COLUMNS, "month")
