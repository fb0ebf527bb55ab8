"""Shuffle a corpus too large for memory and cut it into shards.

First pass: a seeded hash of each row scatters the rows over buckets
that fit in memory. Second pass: every bucket gets a Fisher-Yates shuffle, and
rows are written with their places. Bucket after bucket, the rows are then in uniformly random order,
and dealing them out in turn gives shards whose row counts differ by one at
most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import ensure_checkpoint_dir

BUCKET_BYTES = 16_000_000
MANY_COPIES = 1_000


def fisher_yates(rows: int, seed: int) -> np.ndarray:
    """A uniformly random order: each place from the last down swaps with one at or below it."""
    order = np.arange(rows)
    draws = np.random.default_rng(seed).integers(0, np.arange(rows, 0, -1)) if rows else order
    for last, other in zip(range(rows - 1, 0, -1), draws.tolist(), strict=False):
        order[last], order[other] = order[other], order[last]
    return order


def row_bytes(docs: DataFrame) -> Column:
    """About what a row takes in memory, from all of its columns."""
    sizes = [F.lit(16 * len(docs.columns)).cast("long")]
    for field in docs.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)).cast("long"))
        elif isinstance(field.dataType, (T.ArrayType, T.StructType)):
            sizes.append(F.coalesce(F.length(F.to_json(F.struct(field.name))), F.lit(0)).cast("long"))
    return sum(sizes[1:], sizes[0])


def numbered_copies(docs: DataFrame, many: int = MANY_COPIES) -> DataFrame:
    """`docs` with `_content`, a hash of the whole row, and `_copy`, which tells copies of very frequent rows apart.

    Copies are equal, so those of a row found more than `many` times are made
    anew from one of them and their number; other rows have the copy 0.
    """
    keyed = docs.withColumns({"_content": F.xxhash64(*docs.columns), "_copy": F.lit(0).cast("long")})
    frequent = keyed.groupBy("_content").agg(F.count("*").alias("_times")).where(F.col("_times") > many).checkpoint()
    if frequent.isEmpty():
        return keyed
    one_each = (keyed.join(frequent, "_content").groupBy("_content", "_times")
                .agg(F.first(F.struct(*docs.columns)).alias("_row")))
    again = (one_each.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_times") - 1, F.lit(many))))
             .repartition("_content", "_part")
             .withColumn("_copy", F.explode(F.sequence("_part", F.least(F.col("_part") + many, F.col("_times")) - 1))))
    return keyed.join(frequent, "_content", "left_anti").select(keyed.columns).union(
        again.select(*(F.col("_row")[name].alias(name) for name in docs.columns), "_content", "_copy"))


def shuffled(docs: DataFrame, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """`docs` with `_bucket` and `_place`, the row's place in a random order of the whole table.

    A row's bucket follows from its content, and the rows of a bucket are
    numbered by content before they are shuffled, so the order does not depend
    on how the table is stored or how many tasks there are. Only these numbers
    reach Python; texts stay where Spark can spill them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = docs.agg(F.sum(row_bytes(docs))).first()[0] or 0
    buckets = size // bucket_bytes + 1
    scattered = numbered_copies(docs).withColumn(
        "_bucket", F.pmod(F.xxhash64("_content", "_copy", F.lit(seed)), F.lit(buckets)).cast("int"))
    # One row for each bucket_bytes of data.
    counts = {row["_bucket"]: row["count"] for row in scattered.groupBy("_bucket").count().collect()}
    starts = dict(zip(sorted(counts), np.cumsum([0, *(counts[bucket] for bucket in sorted(counts))]).tolist(), strict=False))

    @F.pandas_udf("long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        present, order = None, np.zeros(0, np.int64)
        for bucket, number in batches:
            found = np.zeros(len(bucket), np.int64)
            borders = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            for low, high in zip(borders, borders[1:], strict=False):
                if high > low and bucket.iloc[low] != present:
                    present = int(bucket.iloc[low])
                    order = starts[present] + fisher_yates(counts[present], hash((seed, present)) & (2**63 - 1))
                found[low:high] = order[number.iloc[low:high] - 1]
            yield pd.Series(found)

    number = F.row_number().over(Window.partitionBy("_bucket").orderBy("_content", "_copy"))
    return scattered.withColumn("_number", number).withColumn("_place", place("_bucket", "_number")).drop("_content", "_copy", "_number")


def shard(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """`docs` with `shard` (from 0) and `slot` (from 0 without gaps in each shard), in random order.

    Row counts of shards differ by one at most. Every row is placed, whatever
    its text or id: repeated rows get places of their own. The same table and
    seed give the same shards, however the table is stored. An empty table
    stays empty. Columns of `docs` named shard or slot are replaced. Maps are
    not supported.
    """
    place = F.col("_place")
    return shuffled(docs.drop("shard", "slot"), seed, bucket_bytes).withColumns({
        "shard": F.pmod(place, F.lit(shards)).cast("int"),
        "slot": F.floor(place / F.lit(shards)).cast("long")}).drop("_bucket", "_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder `shard=N` of Parquet files in slot order."""
    shards = sharded.agg(F.max("shard")).first()[0]
    (sharded.repartitionByRange((shards or 0) + 1, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
