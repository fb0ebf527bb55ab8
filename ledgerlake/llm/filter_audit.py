"""What every order of a set of filters removes, and what each filter adds to the others.

A document is a mask of the filters it fails, and its mask settles in which
step of each order it goes. Every mask is mapped to one wide integer that has
a 64-bit field for each step of each order. The sum of these integers over
the documents of a part then holds all counts at once, and no field can run
over into the next.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

FIELD_BITS = 64
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions over a text; words are runs of characters other than white space."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, part: str = "source") -> DataFrame:
    """`(doc_id, part, mask)` for every row: bit k of `mask` is set if filter k of A to E fails.

    E fails where a smaller doc_id has the same text. A null text counts as
    empty, a null part as an empty string. Rows without a doc_id never fail E
    and make no other row fail it, and neither does a row repeated under one id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(text).values())]
    # Nulls join nothing; their salt keeps them from meeting in one task.
    judged = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("mask"),
        F.unhex(F.md5(text)).alias("content"),
        F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(0).alias("salt")).checkpoint()
    # Copies are told apart by who comes first, so the join is by id and a much copied text is no hot key.
    first = (judged.where("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", "content", F.lit(0).cast("long").alias("salt"), F.lit(True).alias("first")))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (judged.join(first, ["doc_id", "content", "salt"], "left")
            .select("doc_id", "salt", "part", (F.col("mask") + F.when(copied, 16).otherwise(0)).alias("mask")))


def wide_counters(filters: str) -> list[int]:
    """For every mask the integer whose field (order, step) is one where that step removes the document."""
    orders = list(permutations(range(len(filters))))
    counters = []
    for mask in range(1 << len(filters)):
        steps = ((order, next((step for step, k in enumerate(taken) if mask >> k & 1), None))
                 for order, taken in enumerate(orders))
        counters.append(sum(1 << FIELD_BITS * (order * len(filters) + step) for order, step in steps if step is not None))
    return counters


def unpack(total: int, fields: int) -> np.ndarray:
    return np.frombuffer(total.to_bytes(fields * FIELD_BITS // 8, "little"), "<i8")


def audit(judged: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Counts for every part, order of `filters` and step, from `judged(part, mask, good, toxic)`.

    `kept` documents are left after the step, `removed` go in it, `redundant`
    ones fail its filter but went earlier, `unique_fails` fail no other
    filter, `good_lost` and `toxic_lost` are those removed here that are good
    or toxic, and `shapley` is what the filter removes over all orders. Every
    part of `judged` has all its rows, zeros included; an empty table has none.
    """
    size = len(filters)
    orders = list(permutations(range(size)))
    taken = np.array(orders)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        counters = wide_counters(filters)
        packed = [sum(int(n) * counters[mask] for mask, n in zip(chosen["mask"], chosen["n"], strict=True))
                  for chosen in (rows, rows[rows["good"]], rows[rows["toxic"]])]
        removed, good, toxic = (unpack(total, taken.size).reshape(taken.shape) for total in packed)
        # What a filter fails goes in the first step, what it alone fails also in the last.
        fails = np.array([removed[taken[:, 0] == k, 0][0] for k in range(size)])
        alone = np.array([removed[taken[:, -1] == k, -1][0] for k in range(size)])
        by_filter = np.array([removed[taken == k].sum() for k in range(size)])
        columns = (int(rows["n"].sum()) - removed.cumsum(axis=1), removed, fails[taken] - removed, alone[taken], good, toxic,
                   by_filter[taken])
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(filters[k] for k in order) for order in orders], size),
            "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
            **{name: values.ravel() for name, values in zip(COUNTS, columns, strict=True)}})

    # At most four rows for each mask reach a part's task, whatever the part's size.
    return (judged.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n")).groupBy("part")
            .applyInPandas(count, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)))


def audit_text_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """`audit` of the five text filters over `docs`, with `labels(doc_id, quality, toxic)`.

    Documents without a label are neither good nor toxic; of several labels
    of one id any good and any toxic one counts.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = marks.withColumn("salt", F.lit(0).cast("long"))
    marked = failed_filters(docs, part).join(marks, ["doc_id", "salt"], "left")
    return audit(marked.select("part", "mask", F.coalesce("good", F.lit(False)).alias("good"),
                               F.coalesce("toxic", F.lit(False)).alias("toxic")))
