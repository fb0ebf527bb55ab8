"""Positions and portfolio values kept current from the ledger read as a stream.

Both are keyed tables that grow by what a micro-batch changed. A batch reads
the positions its trades touch, applies the trades in transaction_id order
and writes the outcome; a portfolio's value moves by what its positions
gained or lost, so its other positions are not read. Work is dealt out by
position: a portfolio with most of the trades spreads over all tasks.

A batch counts once its version is in the log. A batch that is retried after
that writes nothing, and one that stopped before leaves files nobody reads.
A trade whose id is not above the last one applied to its position is
flagged and skipped, so a file that arrives again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import notional, to_cents
from ledgerlake.operators.positions import STATE_SCHEMA, advance_positions
from ledgerlake.schemas import MONEY, SCHEMAS
from ledgerlake.sources.keyed import add_part, add_version, latest_version, read_keyed

POSITION = ["portfolio_id", "asset_id"]
VALUES = T.StructType([T.StructField("portfolio_id", T.LongType()), T.StructField("worth", T.DecimalType(38, 6))])
PRICES = T.StructType([T.StructField("asset_id", T.LongType()), T.StructField("current_price", MONEY)])


def read_ledger_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The ledger landing folder as a stream of trades, in file order."""
    return (spark.readStream.schema(SCHEMAS["trade_ledger"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


class PositionBook:
    """The positions and values stored below ``sink``, and how they change."""

    def __init__(self, spark: SparkSession, sink: str):
        self.spark, self.sink = spark, sink
        self.version, self.record = latest_version(spark, f"{sink}/log")

    def positions(self, only: DataFrame | None = None) -> DataFrame:
        return read_keyed(self.spark, self.record.get("positions", []), STATE_SCHEMA, POSITION, only)

    def values(self, only: DataFrame | None = None) -> DataFrame:
        """``worth``: the exact value of every portfolio that ever changed, at the stored prices."""
        return read_keyed(self.spark, self.record.get("values", []), VALUES, ["portfolio_id"], only)

    def prices(self) -> DataFrame:
        path = self.record.get("prices")
        return self.spark.read.schema(PRICES).parquet(path) if path else self.spark.createDataFrame([], PRICES)

    def _commit(self, **changes) -> None:
        self.record = {**self.record, **changes}
        self.version += 1
        add_version(self.spark, f"{self.sink}/log", self.version, self.record)

    def _moved(self, gains: DataFrame, path: str) -> list[dict]:
        """Write the new value of every portfolio in ``gains(portfolio_id, gain)``."""
        gains = gains.groupBy("portfolio_id").agg(F.sum("gain").alias("gain"))
        old = self.values(gains.select("portfolio_id"))
        (gains.join(old, "portfolio_id", "left")
         .select("portfolio_id", (F.coalesce("worth", F.lit(0)) + F.col("gain")).cast("decimal(38,6)").alias("worth"))
         .write.parquet(path))
        return add_part(self.spark, self.record.get("values", []), path, VALUES, ["portfolio_id"], f"{self.sink}/merged")

    def reprice(self, assets: DataFrame) -> None:
        """Take over current prices; only positions in assets whose price changed are read."""
        new = assets.groupBy("asset_id").agg(F.max("current_price").alias("current_price"))
        price = {name: F.coalesce(F.col(f"{name}.current_price"), F.lit(0)) for name in ("new", "old")}
        changed = (new.alias("new").join(self.prices().alias("old"), "asset_id", "full").where(price["new"] != price["old"])
                   .select("asset_id", (price["new"] - price["old"]).alias("rise"))).persist()
        if "prices" not in self.record or not changed.isEmpty():
            run = uuid.uuid4().hex
            new.write.parquet(f"{self.sink}/prices/{run}")
            values = self.record.get("values", [])
            if values:
                held = self.positions(changed.select("asset_id")).where("is_open").join(changed, "asset_id")
                values = self._moved(held.select("portfolio_id", notional("quantity", "rise").alias("gain")), f"{self.sink}/repriced/{run}")
            self._commit(prices=f"{self.sink}/prices/{run}", values=values)
        changed.unpersist()

    def apply(self, trades: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch once and write what it changed.

        ``positions`` and ``values`` below the sink have a folder for each
        batch, with the positions traded and the values of touched portfolios.
        """
        if batch_id <= self.record.get("batch_id", -1):
            return
        trades = trades.select("portfolio_id", "asset_id", "transaction_id", "type_id", "quantity", "price_per_unit").persist()
        attempt = f"batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
        state = self.positions(trades.select(*POSITION).distinct())
        advance_positions(state, trades).write.parquet(f"{self.sink}/positions/{attempt}")
        trades.unpersist()
        moved = self.spark.read.parquet(f"{self.sink}/positions/{attempt}").where("changed").join(self.prices(), "asset_id", "left")
        gain = notional(F.col("quantity") - F.col("quantity_before"), F.coalesce("current_price", F.lit(0).cast(MONEY)))
        values = self._moved(moved.select("portfolio_id", gain.alias("gain")), f"{self.sink}/values/{attempt}")
        positions = add_part(self.spark, self.record.get("positions", []), f"{self.sink}/positions/{attempt}", STATE_SCHEMA, POSITION,
                             f"{self.sink}/merged")
        self._commit(batch_id=batch_id, positions=positions, values=values)


def run_position_stream(spark: SparkSession, source_dir: str, assets: DataFrame, sink: str,
                        checkpoint: str, files_per_batch: int = 1) -> None:
    """Run the position stream over all available files, then stop.

    Restarting with the same checkpoint and sink resumes where it stopped;
    prices that changed in between are taken over first.
    """
    book = PositionBook(spark, sink)
    book.reprice(assets)
    query = (read_ledger_stream(spark, source_dir, files_per_batch)
             .writeStream.foreachBatch(book.apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_positions(spark: SparkSession, sink: str) -> DataFrame:
    """Every position that ever opened: its present state, or quantity 0 when closed."""
    return PositionBook(spark, sink).positions().where(F.col("quantity").isNotNull()).select(
        *POSITION, "quantity", "average_buy_price")


def latest_values(spark: SparkSession, sink: str) -> DataFrame:
    """The value of every portfolio whose positions ever changed."""
    return PositionBook(spark, sink).values().select("portfolio_id", to_cents(F.col("worth")).alias("total_value"))
