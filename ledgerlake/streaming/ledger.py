"""Ledger streams: ingest, large-trade alerts, daily volume.

Trades are stored by month of their date. A micro-batch leaves out what its
months already hold and reads no other month, so its cost does not grow with
the batches before it. That also makes a retry safe: whatever the attempt
before managed to store is found and not stored again.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import notional
from ledgerlake.operators.reports import HIGH_VALUE_THRESHOLD
from ledgerlake.schemas import SCHEMAS, TS
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.streaming.positions import read_ledger_stream

LEDGER_COLUMNS = SCHEMAS["trade_ledger"].names
ALERTS = T.StructType([T.StructField("transaction_id", T.LongType()), T.StructField("portfolio_id", T.LongType()),
                       T.StructField("notional", T.DecimalType(31, 6)), T.StructField("transaction_date", TS)])
VOLUMES = T.StructType([T.StructField("day", T.DateType()), T.StructField("day_vol", T.DecimalType(38, 6))])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows stored at ``path``; none where nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_months(spark: SparkSession, store: str, schema: T.StructType, months: list[date | None]) -> DataFrame:
    """The rows of some months of a store, in one scan; the files of other months are not even listed."""
    names = ",".join(str(month or "__HIVE_DEFAULT_PARTITION__") for month in months)
    return _read(spark, f"{store}/month={{{names}}}", schema)


def store_new_rows(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Append this batch's unseen transactions to the month-partitioned store.

    Returns the rows this batch stored, those of an interrupted attempt
    included.
    """
    spark = batch.sparkSession
    schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
    rows = (batch.dropDuplicates(["transaction_id"])
            .withColumns({"batch_id": F.lit(batch_id).cast("long"), "month": F.trunc("transaction_date", "month")})).persist()
    months = [r[0] for r in rows.select("month").distinct().collect()]
    known = read_months(spark, store, schema, months).select("transaction_id")
    new = rows.join(known, "transaction_id", "left_anti")
    new.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(store)
    rows.unpersist()
    return read_months(spark, store, schema, months).where(F.col("batch_id") == batch_id).drop("batch_id")


def _stored(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All rows of a store; none before the first batch."""
    return _read(spark, store, schema).select(*schema.names)


def _run(spark: SparkSession, source_dir: str, checkpoint: str, handler,
         files_per_batch: int) -> None:
    query = (read_ledger_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_ingest(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
               files_per_batch: int = 1) -> None:
    """Ingest the ledger stream into the store, each transaction once."""
    _run(spark, source_dir, checkpoint,
         lambda batch, batch_id: store_new_rows(batch, batch_id, store), files_per_batch)


def stored_ledger(spark: SparkSession, store: str) -> DataFrame:
    return _stored(spark, store, SCHEMAS["trade_ledger"])


def run_high_value_alerts(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                          threshold: int = HIGH_VALUE_THRESHOLD, files_per_batch: int = 1) -> None:
    """Raise one alert per distinct trade with notional above the threshold."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        big = (batch.withColumn("notional", notional())
               .where(F.col("notional") > F.lit(Decimal(threshold))))
        store_new_rows(big.select(*ALERTS.names), batch_id, sink)

    _run(spark, source_dir, checkpoint, handle, files_per_batch)


def alerts(spark: SparkSession, sink: str) -> DataFrame:
    return _stored(spark, sink, ALERTS)


def run_daily_volume(spark: SparkSession, source_dir: str, store: str, sink: str,
                     checkpoint: str, files_per_batch: int = 1) -> None:
    """Add each batch's new transactions to the notional of their days.

    Late back-dated trades add to their own day whenever they arrive; no
    watermark drops them.
    """
    volumes = KeyedTable(spark, sink, VOLUMES, ["day"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = store_new_rows(batch, batch_id, store)
        if volumes.done(batch_id):
            return
        added = (new.where(F.col("transaction_date").isNotNull())
                 .groupBy(F.to_date("transaction_date").alias("day"))
                 .agg(F.sum(notional()).cast("decimal(38,6)").alias("added"))).persist()
        so_far = added.join(volumes.read(added.select("day")), "day", "left")
        volumes.put(so_far.select("day", (F.coalesce("day_vol", F.lit(0)) + F.col("added")).cast("decimal(38,6)").alias("day_vol")),
                    batch_id)
        added.unpersist()

    _run(spark, source_dir, checkpoint, handle, files_per_batch)


def daily_volume(spark: SparkSession, sink: str) -> DataFrame:
    """Current gross notional per day."""
    return KeyedTable(spark, sink, VOLUMES, ["day"]).read()
