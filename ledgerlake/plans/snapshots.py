"""Snapshot jobs: end-of-day rebuilds, incremental upserts, chunked replays,
idempotent ledger appends and typed loads.

Parquet has no transactions, so every job derives its outputs from one
materialised intermediate and writes them into a new run folder under the
store; an append-only log of records says which run folder is current and
how far a replay got. Nothing is overwritten or deleted: a rerun adds a
newer snapshot, and a stopped run resumes from its last record.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.codes import valid_type
from ledgerlake.functions.money import to_cents
from ledgerlake.operators import positions as P
from ledgerlake.operators.ranking import row_positions
from ledgerlake.operators.valuation import live_values, portfolio_market_value
from ledgerlake.schemas import ALL_TABLES, MONEY, SCHEMAS
from ledgerlake.session import new_work_dir
from ledgerlake.sources.keyed import add_part, add_version, latest_version, read_keyed
from ledgerlake.sources.tables import SchemaMismatch, read_table
from ledgerlake.sources.writes import (append_record, count_all, has_data, read_records,
                                       write_parquet_all)

AS_OF = datetime(2026, 1, 1)

_POSITIONS_DDL = ("portfolio_id long, asset_id long, quantity decimal(15,4), "
                  "average_buy_price decimal(15,2)")


def _run_id() -> str:
    return uuid.uuid4().hex


# End of day ----------------------------------------------------------------

def end_of_day(spark: SparkSession, ledger: DataFrame, assets: DataFrame,
               portfolios: DataFrame, store: str, as_of: datetime) -> DataFrame:
    """Rebuild positions from the whole ledger and value every portfolio.

    Writes ``holdings`` and ``portfolio_values`` for ``as_of`` into a new
    run folder and records it; a rerun for the same as_of records a newer
    run, which ``read_snapshot`` then returns.
    """
    run = f"{store}/as_of={as_of:%Y-%m-%d}/run={_run_id()}"
    P.replay_holdings(ledger).write.parquet(f"{run}/holdings")
    holdings = spark.read.parquet(f"{run}/holdings")
    portfolio_market_value(portfolios, holdings, assets).write.parquet(f"{run}/portfolio_values")
    append_record(spark, f"{store}/_log", {"as_of": f"{as_of:%Y-%m-%d}", "run": run})
    return spark.read.parquet(f"{run}/portfolio_values")


def read_snapshot(spark: SparkSession, store: str, as_of: datetime, table: str) -> DataFrame:
    """The latest recorded end-of-day ``holdings`` or ``portfolio_values``."""
    runs = [r["run"] for r in read_records(spark, f"{store}/_log")
            if r["as_of"] == f"{as_of:%Y-%m-%d}"]
    if not runs:
        raise FileNotFoundError(f"no snapshot for {as_of:%Y-%m-%d} in {store}")
    return spark.read.parquet(f"{runs[-1]}/{table}")


def end_of_day_positions(spark: SparkSession, root: str) -> DataFrame:
    store = new_work_dir(spark, "end_of_day")
    return end_of_day(spark, read_table(spark, root, "trade_ledger"),
                      read_table(spark, root, "assets"), read_table(spark, root, "portfolios"),
                      store, AS_OF)


# Incremental upsert ----------------------------------------------------------

_KEY = ["portfolio_id", "asset_id"]
_VALUES = T.StructType([T.StructField("portfolio_id", T.LongType()), T.StructField("total_value", MONEY)])
_BEFORE_ALL = -(2 ** 62)   # below every transaction_id


def incremental_update(spark: SparkSession, holdings: DataFrame, ledger: DataFrame,
                       assets: DataFrame, portfolios: DataFrame, store: str) -> DataFrame:
    """Upsert ledger trades into the stored positions; revalue touched portfolios.

    The first run takes ``holdings`` over into the store. Positions and values
    are keyed tables there, so a run reads the positions its trades touch and
    those of touched portfolios, and writes only what changed. The store's log
    tells the last applied transaction_id: a rerun, or a restart after a stop,
    applies only later trades, and a run stopped before its record leaves only
    files nobody reads.
    """
    version, record = latest_version(spark, f"{store}/log")
    run = f"{store}/run={_run_id()}"

    def grown(name: str, schema: T.StructType, keys: list[str]) -> list[dict]:
        return add_part(spark, record.get(name, []), f"{run}/{name}", schema, keys, f"{store}/merged")

    if not record:
        (holdings.dropDuplicates(_KEY)
         .select(*_KEY, "quantity", "average_buy_price", F.lit(True).alias("is_open"), F.lit(_BEFORE_ALL).alias("last_tx"))
         .write.parquet(f"{run}/opening"))
        record = {"upto": _BEFORE_ALL, "positions": add_part(spark, [], f"{run}/opening", P.STATE_SCHEMA, _KEY, f"{store}/merged")}
    ledger = ledger.where(F.col("transaction_id") > F.lit(record["upto"]))
    trades = ledger.where(valid_type() & (F.col("quantity") > 0))
    state = read_keyed(spark, record["positions"], P.STATE_SCHEMA, _KEY, trades.select(*_KEY).distinct())
    P.advance_positions(state, trades).write.parquet(f"{run}/positions")
    moved = spark.read.parquet(f"{run}/positions")
    record = {**record, "positions": grown("positions", P.STATE_SCHEMA, _KEY)}

    # Values of earlier runs stand until a later run touches their portfolio.
    touched = moved.where("changed").select("portfolio_id").distinct()
    held = read_keyed(spark, record["positions"], P.STATE_SCHEMA, _KEY, touched).where("is_open")
    (touched.join(live_values(held, assets), "portfolio_id", "left")
     .select("portfolio_id", F.coalesce("live_value", to_cents(F.lit(0))).alias("total_value")).write.parquet(f"{run}/values"))
    last = ledger.agg(F.max("transaction_id")).first()[0]
    record = {**record, "values": grown("values", _VALUES, ["portfolio_id"]), "upto": record["upto"] if last is None else last}
    add_version(spark, f"{store}/log", version + 1, record)

    now = spark.read.parquet(f"{run}/values").select("portfolio_id", F.lit(True).alias("touched"))
    known = read_keyed(spark, record["values"], _VALUES, ["portfolio_id"]).select(
        "portfolio_id", F.lit(True).alias("known"), F.col("total_value").alias("value"))
    return portfolios.join(now, "portfolio_id", "left").join(known, "portfolio_id", "left").select(
        "portfolio_id", F.coalesce("touched", F.lit(False)).alias("touched"),
        F.when(F.col("known"), F.col("value")).otherwise(F.col("total_value")).alias("total_value"))


def incremental_position_update(spark: SparkSession, root: str) -> DataFrame:
    store = new_work_dir(spark, "incremental")
    return incremental_update(spark, read_table(spark, root, "holdings"),
                              read_table(spark, root, "trade_ledger"),
                              read_table(spark, root, "assets"),
                              read_table(spark, root, "portfolios"), store)


def apply_trades(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the whole ledger into the stored holdings; write the new snapshot."""
    out = new_work_dir(spark, "apply_trades")
    P.apply_trades(read_table(spark, root, "holdings"),
                   read_table(spark, root, "trade_ledger")).write.parquet(f"{out}/holdings")
    return spark.read.parquet(f"{out}/holdings")


# Chunked replay --------------------------------------------------------------

def range_bounds(ledger: DataFrame, range_rows: int) -> DataFrame:
    """`(range, first)`: number, from 0, and first transaction_id of each range of ``range_rows`` ids."""
    ids = ledger.select("transaction_id").distinct()
    return (row_positions(ids, "transaction_id")
            .where((F.col("position") - 1) % range_rows == 0)
            .select(F.floor((F.col("position") - 1) / range_rows).alias("range"), F.col("transaction_id").alias("first")))


def chunked_replay(spark: SparkSession, ledger: DataFrame, store: str, range_rows: int,
                   stop_after: int | None = None) -> DataFrame:
    """Replay the ledger range by range, checkpointing the state after each.

    Range boundaries are fixed by the first run and written to the store.
    Each range's state goes to a new folder and is logged when complete; a
    restart continues after the last logged range. ``stop_after`` ends the
    run early after that many ranges, as a stop would.
    """
    plans = read_records(spark, f"{store}/_plan")
    if not plans:
        path = f"{store}/bounds/run={_run_id()}"
        range_bounds(ledger, range_rows).write.parquet(path)
        append_record(spark, f"{store}/_plan", {"bounds": path, "ranges": spark.read.parquet(path).count()})
        plans = read_records(spark, f"{store}/_plan")
    bounds, ranges = spark.read.parquet(plans[0]["bounds"]), plans[0]["ranges"]
    progress = read_records(spark, f"{store}/_progress")
    done = max((r["done"] for r in progress), default=0)
    state_path = max(progress, key=lambda r: r["done"])["state"] if progress else None
    ran = 0
    for i in range(done, ranges):
        if stop_after is not None and ran >= stop_after:
            break
        edges = sorted(row["first"] for row in bounds.where(F.col("range").isin(i, i + 1)).collect())
        part = ledger.where(F.col("transaction_id") >= edges[0])
        if len(edges) > 1:
            part = part.where(F.col("transaction_id") < edges[1])
        state = spark.read.parquet(state_path) if state_path else None
        state_path = f"{store}/state/r={i}/run={_run_id()}"
        P.fold_ledger(part, state, "positions").write.parquet(state_path)
        append_record(spark, f"{store}/_progress", {"done": i + 1, "state": state_path})
        ran += 1
    if state_path is None:
        return spark.createDataFrame([], _POSITIONS_DDL)
    return spark.read.parquet(state_path)


def chunked_ledger_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay in four ranges of equal row count, checkpointed after each."""
    ledger = read_table(spark, root, "trade_ledger")
    n = ledger.select("transaction_id").distinct().count()
    store = new_work_dir(spark, "chunked_replay")
    return chunked_replay(spark, ledger, store, max(1, -(-n // 4)))


# Ledger store ----------------------------------------------------------------

def append_to_store(spark: SparkSession, batch: DataFrame, store: str) -> DataFrame:
    """Append a ledger batch to a store partitioned by trade month.

    Rows repeated in the batch are stored once, and transactions already
    in the store are skipped; only the months the batch touches are read
    for that check. Returns the rows appended.
    """
    batch = (batch.dropDuplicates(["transaction_id"])
             .withColumn("month", F.trunc("transaction_date", "month")))
    if has_data(spark, store):
        months = [r[0] for r in batch.select("month").distinct().collect()]
        stored = spark.read.parquet(store)
        known = stored.where(F.col("month").isin([m for m in months if m is not None])
                             | (F.col("month").isNull() if None in months else F.lit(False)))
        batch = batch.join(known.select("transaction_id"), "transaction_id", "left_anti")
    # Few files for each month, and a month with most trades still spreads over tasks.
    batch.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(store)
    return batch


def append_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Append the ledger to an empty store twice; report stored rows per month."""
    store = new_work_dir(spark, "ledger_store")
    ledger = read_table(spark, root, "trade_ledger")
    append_to_store(spark, ledger, store)
    append_to_store(spark, ledger, store)   # a rerun adds nothing
    return (spark.read.parquet(store).groupBy(F.col("month").cast("date").alias("month"))
            .agg(F.count_distinct("transaction_id").alias("rows_stored")))


# Typed load -----------------------------------------------------------------

def load_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed read of every table, NOT NULL validation, quarantine, write.

    A file whose columns or types differ from the declared schema is
    refused whole: its counts are null and its quarantine table tells why.
    Valid rows are written unchanged; invalid rows go to a quarantine table
    with their table and reason.
    """
    out = out or new_work_dir(spark, "load_tables")
    refused = set()
    outputs = {}
    for name in ALL_TABLES:
        try:
            df = read_table(spark, root, name, check=True)
        except SchemaMismatch as mismatch:
            refused.add(name)
            outputs[f"{out}/quarantine/{name}"] = spark.createDataFrame(
                [(name, f"SCHEMA:{mismatch}", None)], "table_name string, reason string, row string")
            continue
        required = [f.name for f in SCHEMAS[name].fields if not f.nullable]
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
        flagged = df.withColumn("_missing", missing)
        outputs[f"{out}/tables/{name}"] = flagged.where(F.size("_missing") == 0).drop("_missing")
        outputs[f"{out}/quarantine/{name}"] = (
            flagged.where(F.size("_missing") > 0)
            .select(F.lit(name).alias("table_name"),
                    F.concat(F.lit("NOT_NULL:"), F.array_join("_missing", ",")).alias("reason"),
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row")))
    write_parquet_all(outputs)
    loaded = [name for name in ALL_TABLES if name not in refused]
    counts = count_all({f"{kind}/{name}": spark.read.parquet(f"{out}/{kind}/{name}")
                        for name in loaded for kind in ("tables", "quarantine")})
    rows = [(name, counts[f"tables/{name}"] + counts[f"quarantine/{name}"],
             counts[f"tables/{name}"], counts[f"quarantine/{name}"]) for name in loaded]
    rows += [(name, None, None, None) for name in refused]
    return spark.createDataFrame(
        rows, "table_name string, rows_read long, rows_valid long, rows_rejected long")


APPEND_LEDGER_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       COUNT(DISTINCT transaction_id) AS rows_stored
FROM trade_ledger GROUP BY 1
"""


def _load_tables_sql() -> str:
    parts = []
    for name in ALL_TABLES:
        required = " AND ".join(f"{f.name} IS NOT NULL" for f in SCHEMAS[name].fields
                                if not f.nullable)
        parts.append(f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
                     f"COUNT(*) FILTER (WHERE {required}) AS rows_valid, "
                     f"COUNT(*) FILTER (WHERE NOT ({required})) AS rows_rejected FROM {name}")
    return "\nUNION ALL\n".join(parts)


LOAD_TABLES_SQL = _load_tables_sql()
