"""Documents that repeat each other nearly word for word.

Texts are multisets of word shingles. A bagged minwise signature makes the
chance that two registers agree equal to the weighted Jaccard similarity:
every shingle draws the points of a Poisson process over the levels of its
count, halving those levels into blocks with a rate of their own, and each
register keeps its earliest point. Points come in order of time, so a
shingle stops once it is later than every register.

Signatures are cut into bands; texts that share a band are candidates, and
the exact weighted similarity of their shingles decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.llm.words import WordHashes, mix, numbered, shingles
from ledgerlake.session import ensure_checkpoint_dir

WORDS, THRESHOLD = 5, 0.8
BANDS, ROWS = 20, 4          # finds a pair at the threshold with probability 0.99997
SHINGLES_AT_ONCE = 300_000   # bounds the memory of a task
BIN_CHARS = 4_000_000        # likewise, of tasks that compare texts


def signatures(bags: list[np.ndarray], registers: int) -> np.ndarray:
    """One row of `registers` earliest points for each multiset of 64-bit values."""
    parts = [np.unique(bag, return_counts=True) for bag in bags]
    owner = np.repeat(np.arange(len(bags)), [len(values) for values, _ in parts])
    value = np.concatenate([values for values, _ in parts])
    weight = np.concatenate([counts for _, counts in parts]).astype(np.int64)
    earliest = np.full(len(bags) * registers, np.inf)

    # Levels (0,1], (1,2], (2,4], (4,8], ... of the counts: the block's width is its rate.
    blocks = []
    low, width, block = 0, 1, 0
    at = np.arange(len(value))
    while len(at):
        blocks.append((at, np.full(len(at), low), np.full(len(at), width), np.full(len(at), block, np.uint64)))
        low, width, block = low + width, max(1, low + width), block + 1
        at = at[weight[at] > low]
    at, low, width, block = (np.concatenate(column) for column in zip(*blocks, strict=True))
    seed, owner, weight = mix(value[at] + mix(block)), owner[at], weight[at]
    time = np.zeros(len(at))
    while len(at):
        seed = mix(seed)
        time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        draw = mix(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        level = low + (draw >> np.uint64(32)).astype(np.int64) % width
        slot = owner * registers + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        kept = (level < weight) & (time < earliest[slot])
        np.minimum.at(earliest, slot[kept], time[kept])
        open_ = time < earliest.reshape(-1, registers).max(axis=1)[owner]
        seed, time, owner, low, width, weight = (x[open_] for x in (seed, time, owner, low, width, weight))
        at = owner
    return earliest.reshape(-1, registers)


def band_keys(points: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band; single precision, so machines that differ in the last bit agree."""
    bits = points.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(-1, bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), bits.shape[:2])
    for row in range(rows):
        keys = mix(keys + bits[:, :, row])
    return keys.view(np.int64)


def sign(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """`(doc_id, _text_key, text_id, bands)`: texts with the same words in order share a text_id."""
    # Texts are taken from the Arrow batch one by one, so a task holds no second copy of the batch.
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def flush(rows_, bags, keys):
            filled = [k for k, bag in enumerate(bags) if len(bag)]
            found: list = [[]] * len(bags)
            if filled:
                rows_of = band_keys(signatures([bags[k] for k in filled], bands * rows), bands, rows)
                for k, row in zip(filled, rows_of, strict=True):
                    found[k] = row
            ids, text_keys = zip(*rows_, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(text_keys, pa.int64()), pa.array(keys, pa.binary()),
                                               pa.array(found, pa.list_(pa.int64()))], ["doc_id", "_text_key", "text_id", "bands"])

        for batch in batches:
            ids, bags, keys, held = [], [], [], 0
            for doc_id, text_key, text in zip(batch["doc_id"].to_pylist(), batch["_text_key"].to_pylist(), batch["text"], strict=True):
                split = (text.as_py() or "").split()
                bag = shingles(hashes.of(split), words)
                ids.append((doc_id, text_key))
                bags.append(bag)
                keys.append(hash_text(split))
                held += len(bag)
                if held >= SHINGLES_AT_ONCE:
                    yield flush(ids, bags, keys)
                    ids, bags, keys, held = [], [], [], 0
            if ids:
                yield flush(ids, bags, keys)

    return keyed(docs).select("doc_id", "_text_key", "text").mapInArrow(
        signed, "doc_id long, _text_key long, text_id binary, bands array<long>")


def keyed(docs: DataFrame) -> DataFrame:
    """`docs` with `_text_key`; an id may repeat with another text, so only both together name a text."""
    return docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "_text_key": F.xxhash64("text")})


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Rows of two tables with the same doc_id, or none, and the same _text_key."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["_text_key"] == right["_text_key"])


def hash_text(words: list[str]) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(" ".join(words))


def bridges(bags: list[np.ndarray], groups: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of `groups` that belong together, as multisets of theirs overlap by `threshold` or more, or by way of others.

    Starting from one group, each multiset reached looks up its values in an
    index of those not reached yet, so a crowd of near copies is soon
    exhausted. Every group reached is paired with the start. Multisets are in
    `numbered` form.
    """
    sizes = np.array([len(bag) for bag in bags])
    order = np.argsort(groups, kind="stable")
    ends = np.r_[np.flatnonzero(np.diff(groups[order])) + 1, len(order)] if len(order) else []
    members = dict(zip(groups[order[np.array(ends, int) - 1]], np.split(order, ends[:-1]), strict=True)) if len(order) else {}
    apart = np.ones(len(bags), bool)
    left = indexed = len(bags)
    values = owners = None
    links = []

    def reach(k: int) -> list[int]:
        nonlocal left
        group = members[groups[k]]
        apart[group] = False
        left -= len(group)
        return list(group)

    for start in sorted(members, key=lambda group: -len(members[group])):
        if not apart[members[start][0]]:
            continue
        reached = reach(members[start][0])
        while reached and left:
            if values is None or 2 * left <= indexed:
                rest, indexed = np.flatnonzero(apart), left
                values = np.concatenate([bags[k] for k in rest])
                by_value = np.argsort(values, kind="stable")
                values, owners = values[by_value], np.repeat(rest, sizes[rest])[by_value]
            k = reached.pop()
            low, high = np.searchsorted(values, bags[k], "left"), np.searchsorted(values, bags[k], "right")
            runs = high - low
            hits = owners[np.repeat(high - np.cumsum(runs), runs) + np.arange(runs.sum())]
            if not len(hits):
                continue
            first = hits.min()   # near copies stand close together, so few places are counted
            shared = np.bincount(hits - first)
            met = np.flatnonzero(shared)
            shared, met = shared[met], met + first
            for other in met[apart[met] & (shared >= threshold * (sizes[met] + sizes[k] - shared))]:
                if apart[other]:
                    links.append((start, groups[other]))
                    reached += reach(other)
    return links


def bridged(placed: DataFrame, bins: int, place: list[str], words: int, threshold: float) -> DataFrame:
    """Links `(a, b)` between groups of `placed(main, text_id, group, text)` whose texts meet at the same `place`."""
    def compare(bin_: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        bin_ = bin_.sort_values(["main", "group"]).drop_duplicates("text_id")
        bags = [numbered(shingles(hashes.of(text.split()), words)) for text in bin_["text"]]
        groups, names = pd.factorize(bin_["group"])
        return pd.DataFrame([(names[a], names[b]) for a, b in bridges(bags, groups, threshold)], columns=["a", "b"])

    return (placed.select("main", "text_id", "group", "text", F.pmod(F.xxhash64(*place), F.lit(bins)).alias("bin"))
            .groupBy("bin").applyInPandas(compare, "a binary, b binary"))


def block(count: str) -> Column:
    """Which of `count` blocks a text is in."""
    return F.pmod(F.xxhash64("text_id"), F.col(count))


def linked_astray(near: DataFrame, words: int, threshold: float, bin_chars: int) -> DataFrame:
    """Links `(a, b)` between different groups of crowds that are larger than a bin.

    `near(main, text_id, group, text)` holds the texts of each crowd. Those
    outside of its largest group are compared with all others: every block of
    strays meets every block of texts.
    """
    of_group = near.groupBy("main", "group").agg(F.sum(F.length("text")).alias("chars"))
    crowds = of_group.groupBy("main").agg(F.sum("chars").alias("chars"), F.max("chars").alias("most"), F.max_by("group", F.struct("chars", "group")).alias("largest"))
    crowds = crowds.where("most < chars").select(
        "main", "largest", "chars", (F.col("chars") - F.col("most")).alias("stray_chars"),
        F.ceil(F.col("chars") / bin_chars).alias("blocks"), F.ceil((F.col("chars") - F.col("most")) / bin_chars).alias("stray_blocks"))
    volume = crowds.agg(F.sum(F.expr("chars * stray_blocks + stray_chars * blocks"))).first()[0] or 0

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    placed = near.join(crowds, "main")
    texts = placed.withColumn("block", block("blocks")).withColumn("stray_block", every("stray_blocks"))
    strays = placed.where(F.col("group") != F.col("largest")).withColumn("block", every("blocks")).withColumn("stray_block", block("stray_blocks"))
    return bridged(texts.unionByName(strays), 2 * volume // bin_chars + 1, ["main", "block", "stray_block"], words, threshold)


def classify(docs: DataFrame, words: int, threshold: float, bands: int, rows: int, bin_chars: int = BIN_CHARS) -> DataFrame:
    """`(doc_id, _text_key, class)` for every row of `docs`.

    Copies become one text first. In each band the text of highest rank is the
    pivot, and all texts with a common pivot are a crowd. Each task gets
    crowds of about `bin_chars` characters and links what is alike in them,
    through an index and without writing out pairs. A larger crowd is cut into
    blocks; what is apart after that is compared across them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = sign(docs, words, bands, rows).checkpoint()
    distinct = signed.groupBy("text_id").agg(F.first("bands").alias("bands"), F.max(F.struct("doc_id", "_text_key")).alias("at"))
    banded = distinct.select("text_id", "at", F.xxhash64("text_id").alias("rank"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rank").alias("low"), F.max("rank").alias("main")).where("low <> main")
    members = banded.join(shared, "band").groupBy("main", "text_id").agg(F.first("at").alias("at")).checkpoint()
    wanted = members.select("text_id", "at.doc_id", "at._text_key").distinct()
    stored = keyed(docs.select("doc_id", "text"))
    texts = stored.join(wanted, same_row(stored, wanted)).groupBy("text_id").agg(F.first("text").alias("text"))
    around = members.select("main", "text_id").join(texts, "text_id").withColumn("group", F.col("text_id")).checkpoint()

    crowds = around.groupBy("main").agg(F.sum(F.length("text")).alias("chars"))
    volume, most = crowds.agg(F.sum("chars"), F.max("chars")).first()
    large = crowds.where(F.col("chars") > bin_chars).select("main", F.ceil(F.col("chars") / bin_chars).alias("blocks"))
    is_cut = (most or 0) > bin_chars
    cut = around.join(large, "main", "left").withColumn("block", F.coalesce(block("blocks"), F.lit(0))) if is_cut else around
    links = bridged(cut, 2 * (volume or 0) // bin_chars + 1, ["main", "block"] if is_cut else ["main"], words, threshold)
    groups = connected_components(links).withColumnRenamed("node", "text_id")
    classes = signed.join(groups, "text_id", "left").select("doc_id", "_text_key", F.coalesce("component", "text_id").alias("class"))
    if is_cut:
        near = around.drop("group").join(large, "main", "left_semi").join(groups, "text_id", "left").select(
            "main", "text_id", F.coalesce("component", "text_id").alias("group"), "text")
        merged = connected_components(linked_astray(near, words, threshold, bin_chars)).withColumnRenamed("node", "class")
        classes = classes.join(merged, "class", "left").select("doc_id", "_text_key", F.coalesce("component", "class").alias("class"))
    return classes.checkpoint()


def near_duplicates(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """`(doc_id, class_id)` for every row: documents linked by near-equal texts share a class.

    Two texts are linked if the multisets of their `words`-word shingles have
    a weighted Jaccard similarity of `threshold` or more; links carry on, and
    a class is named by its lowest doc_id. A text of fewer words is one
    shingle of all of them. Texts without words (empty, blank or null) equal
    each other. Repeated rows stay, in the same class; an id that repeats with
    another text has the class of each; a null doc_id gets the class of its
    text, or null if no copy has an id.
    """
    classes = classify(docs, words, threshold, bands, rows).select("doc_id", "class")
    lowest = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return classes.join(lowest, "class").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD,
                         bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """`docs` with one row of every class: that of lowest doc_id, and of its repeated rows one.

    A row without an id stays only if no row of its class has one.
    """
    classes = classify(docs, words, threshold, bands, rows)
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "_text_key")
    first = classes.groupBy("class").agg(F.min(row).alias("first"))
    counted = classes.groupBy("class", "doc_id", "_text_key").agg(F.count("*").alias("times"))
    judged = counted.join(first, "class").select("doc_id", "_text_key", "times", (row == F.col("first")).alias("stays"))
    stored = keyed(docs)
    others, repeated = judged.where("not stays"), judged.where("stays and times > 1")
    kept = stored.join(others, same_row(stored, others), "left_anti")
    if not repeated.isEmpty():
        single = kept.join(repeated, same_row(kept, repeated), "left_anti")
        kept = single.union(kept.join(repeated, same_row(kept, repeated), "left_semi").dropDuplicates(["doc_id", "_text_key"]))
    return kept.select(docs.columns)
