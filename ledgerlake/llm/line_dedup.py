"""Lines that repeat earlier lines, up to a few typed characters.

A line within `max_edits` edits of another keeps at least one of the other's
`max_edits + 1` segments unchanged, shifted by no more than the edits around
it allow. Segments are indexed by line length, number and content; every line
probes the index of its own and the shorter lengths with the substrings that
could be such a segment, and a banded edit distance decides.

Segments of short lines would be a few characters that many lines share. Short
lines meet instead where deleting up to `max_edits` characters from each leaves
the same text, as it does for any two lines that close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir

MAX_EDITS = 2
SHORT_CHARS = 20   # shorter lines are compared by what deletions leave of them


def _segment(length: Column, number: int, count: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment of a line of `length`; the last segments are the longer ones."""
    short, longer = F.floor(length / count), F.pmod(length, F.lit(count))
    before = F.greatest(F.lit(0), longer - (count - number))
    return short * number + before, short + F.when(F.lit(number) >= F.lit(count) - longer, 1).otherwise(0)


def _keys(line: Column, max_edits: int) -> tuple[list[Column], list[Column]]:
    """Index entries of a line, and its probes for lines up to `max_edits` shorter."""
    length, count = F.length(line), max_edits + 1
    entries, probes = [], []
    for shorter in range(max_edits + 1):
        for number in range(count):
            start, size = _segment(length - shorter, number, count)
            low = max(-number, shorter - (max_edits - number))
            high = min(number, shorter + (max_edits - number))
            for shift in range(low, high + 1):
                key = F.xxhash64(length - shorter, F.lit(number), F.substring(line, start + 1 + shift, size))
                (entries if shorter == shift == 0 else probes).append(key)
    return entries, probes


def _left_over(line: Column, deletions: int) -> Column:
    """All texts that up to `deletions` deleted characters leave of a line."""
    def without_one(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.concat(
            F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))

    texts = F.array(line)
    for _ in range(deletions):
        texts = F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without_one))))
    return texts


def _near_short_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Pairs `(a, b)` as in `near_lines`, possibly repeated, by what deletions leave of both lines."""
    keys = lines.select("id", "line", F.explode(_left_over(F.col("line"), max_edits)).alias("rest")).select(
        "id", "line", F.xxhash64("rest").alias("key"))
    left, right = keys.toDF("a", "line_a", "key"), keys.toDF("b", "line_b", "key")
    close = F.levenshtein("line_a", "line_b", max_edits).between(0, max_edits)
    return left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs `(a, b)` of the ids of `lines(id, line)`, all different, at most `max_edits` edits apart.

    Each pair comes once.
    """
    entries, probes = _keys(F.col("line"), max_edits)
    short = max(SHORT_CHARS, 2 * max_edits + 1)
    # The longest short lines are in both comparisons, since their partners may be longer.
    long_enough = lines.where(F.length("line") >= short - max_edits)
    keys = long_enough.select("id", F.explode(F.array(
        *(F.struct(key.alias("key"), F.lit(indexed).alias("indexed"))
          for indexed, some in ((True, entries), (False, probes)) for key in some))).alias("at")).select("id", "at.*")
    by_key = Window.partitionBy("key")
    met = (keys.withColumns({"rows": F.count("*").over(by_key), "entries": F.count_if("indexed").over(by_key)})
           .where("rows > 1 and entries > 0").select("id", "key", "indexed"))
    texts = met.join(lines, "id")
    left = texts.where("indexed").select("key", F.col("id").alias("a"), F.col("line").alias("line_a"))
    right = texts.select("key", "indexed", F.col("id").alias("b"), F.col("line").alias("line_b"))
    once = (F.col("a") != F.col("b")) & (~F.col("indexed") | (F.col("a") < F.col("b")))
    close = F.levenshtein("line_a", "line_b", max_edits).between(0, max_edits)
    pairs = left.join(right, (left["key"] == right["key"]) & once & close).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.union(_near_short_lines(lines.where(F.length("line") < short), max_edits)).distinct()


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """`(doc_id, n_lines, n_links, repeated)` for every doc_id of `docs`.

    `repeated` lists the numbers (from 0) of the lines that stand earlier in
    the corpus, by doc_id and line number, equal or at most `max_edits` edits
    apart. `n_links` counts, over the document's lines, the other texts that
    close. Blank lines are never repeated; a null, empty or blank text has no
    lines. Rows that share a doc_id, or have none, are one document, so rows
    repeated in full are no copies of each other and keep their lines.
    """
    spark = docs.sparkSession
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike(r"\S")))
    path = new_work_dir(spark, "lines")
    (lines.groupBy("line").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "line_no")).alias("first"))
     .withColumn("id", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))
    distinct = spark.read.parquet(path)

    pairs = near_lines(distinct.select("id", "line"), max_edits)
    both = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    firsts = distinct.select(F.col("id").alias("other"), F.col("first").alias("other_first"))
    linked = both.join(firsts, "other").groupBy("id").agg(F.count("*").alias("links"), F.min("other_first").alias("earlier"))
    told = (distinct.select("id", "copies", "first", F.xxhash64("line").alias("hash"), F.crc32("line").alias("check"))
            .join(linked, "id", "left").where("copies > 1 or links > 0")
            .select("hash", "check", "first", F.coalesce("links", F.lit(0)).alias("links"), "earlier"))
    here = F.struct("doc_id", "line_no")
    judged = (lines.select("doc_id", "line_no", F.xxhash64("line").alias("hash"), F.crc32("line").alias("check"))
              .join(told, ["hash", "check"], "left")
              .withColumn("gone", (here > F.col("first")) | (F.col("earlier") < F.col("first"))))
    found = judged.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum("links"), F.lit(0)).alias("n_links"),
        F.sort_array(F.collect_list(F.when(F.col("gone"), F.col("line_no")))).alias("repeated"))
    everyone = docs.select("doc_id").distinct()
    return everyone.join(found, everyone["doc_id"].eqNullSafe(found["doc_id"]), "left").select(
        everyone["doc_id"], F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("repeated", F.array()).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """`docs` without the lines that `repeated_lines` names; documents without an id stay as they are."""
    found = repeated_lines(docs, **options).where("size(repeated) > 0").select("doc_id", F.col("repeated").alias("_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("_gone", number)), "\n")
    return docs.join(found, "doc_id", "left").withColumn(
        "text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)).select(docs.columns)
