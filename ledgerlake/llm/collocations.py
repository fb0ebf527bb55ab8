"""Word pairs and triples that stand together more often than their parts would suggest.

All phrases of one to three words are counted once. The counts are then a
stream that is read twice, sorted by first words and sorted by last words.
In such an order every phrase follows its own beginning, so one pass with a
few numbers in hand gives each phrase the counts of its parts and each pair
the count of its most frequent extension. No table of phrases is held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.session import ensure_checkpoint_dir

WORDS = ["w1", "w2", "w3"]
WORDS_AT_ONCE = 1_000_000   # bounds the memory of a task
FILTER_BITS = 1 << 27       # 16 MB, whatever the size of the corpus
SLICE_BYTES = 4_000_000     # likewise, for very long texts

# Capital letters become small and tabs spaces; a full stop stands for all that ends a piece, so no word holds one.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")


class Numbers(dict):
    """A number for every key looked up, in order of appearance."""

    def __missing__(self, key) -> int:
        value = self[key] = len(self)
        return value


def slices(text: str) -> Iterator[list[bytes]]:
    """The words of a text, with b"." between pieces and at the end, some megabytes at a time."""
    plain, start = text.encode().translate(_PLAIN) + b".", 0
    while start < len(plain):
        end = plain.find(b".", min(start + SLICE_BYTES, len(plain) - 1)) + 1
        yield plain[start:end].replace(b".", b" . ").split()
        start = end


class Batch:
    """Words of many texts as numbers, with what it takes to spell phrases of them."""

    def __init__(self):
        self.spelt, self.names, self.words, self.langs, self.held = Numbers({b".": 0}), Numbers(), [], [], 0

    def add(self, lang: str, split: list[bytes]) -> None:
        self.words.append(np.fromiter(map(self.spelt.__getitem__, split), np.int64, len(split)))
        self.langs.append(np.full(len(split), self.names[lang], np.int32))
        self.held += len(split)

    def phrases(self, frequent: np.ndarray | None) -> pa.Table:
        """`(phrase, n)` of all phrases of up to two words or, given `frequent` pairs, of those triples whose pairs may be frequent.

        A phrase is written as language, tab and words; the one without words
        counts all words of a language. Phrases that begin alike are neighbours.
        """
        words, langs = np.append(np.concatenate(self.words), [0, 0]), np.concatenate(self.langs)
        spelt = pa.array(list(self.spelt), pa.binary()).cast(pa.string())
        names = pc.binary_join_element_wise(pa.array(list(self.names), pa.string()), "", "\t")

        def joined(start: pa.Array, *numbers: np.ndarray) -> pa.Array:
            return pc.binary_join_element_wise(start, *(spelt.take(pa.array(number)) for number in numbers), " ")

        def longer(group: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
            codes, group, counts = np.unique(group << 32 | word, return_inverse=True, return_counts=True)
            return codes >> 32, codes & 0xFFFFFFFF, group, counts

        at = np.flatnonzero(words)
        lang, first, group, counts = longer(langs[at].astype(np.int64), words[at])
        singles = pc.binary_join_element_wise(names.take(pa.array(lang)), spelt.take(pa.array(first)), "")
        follows = words[at + 1] > 0
        at = at[follows]
        begun, second, group, pair_counts = longer(group[follows], words[at + 1])
        if frequent is None:
            parts = [(names, np.bincount(lang, counts, len(names)).astype(np.int64)), (singles, counts),
                     (joined(singles.take(pa.array(begun)), second), pair_counts)]
            return pa.concat_tables(pa.table({"phrase": texts, "n": n}) for texts, n in parts)
        hashed, of_lang = (np.fromiter((xxh64_intdigest(text, 42) for text in texts), np.uint64, len(texts)) for texts in (self.spelt, self.names))
        places = of_lang[lang[begun]] ^ hashed[first[begun]] >> np.uint64(3) ^ hashed[second] >> np.uint64(7)
        places = (places & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        may_be = np.zeros(len(words), bool)
        may_be[at] = (frequent[places >> 6] >> (places & 63) & 1)[group] > 0
        both = may_be[at] & may_be[at + 1]
        pair, third, _, counts = longer(group[both], words[at[both] + 2])
        return pa.table({"phrase": joined(singles.take(pa.array(begun[pair])), second[pair], third), "n": counts})


def count_phrases(docs: DataFrame, at_least: int, frequent: Broadcast | None = None) -> DataFrame:
    """`(phrase, n)` of phrases found `at_least` times, as in `Batch.phrases`, and of those without words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = frequent.value if frequent else None
        held = Batch()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for split in slices(text.as_py() or ""):
                    held.add(lang.as_py(), split)
                    if held.held >= WORDS_AT_ONCE:
                        yield from held.phrases(pairs).to_batches(100_000)
                        held = Batch()
        if held.held:
            yield from held.phrases(pairs).to_batches(100_000)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    # Counts were already combined where they arose; dealing them out before the sum spares combining them again.
    return (docs.select(lang.alias("lang"), "text").mapInArrow(count, "phrase string, n long")
            .repartition("phrase").groupBy("phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= at_least) | F.col("phrase").endswith("\t")))


def phrase_filter(pairs: DataFrame) -> np.ndarray:
    """A bit array of fixed size in which the place of every one of `pairs(lang, w1, w2)` is set."""
    hashed = F.xxhash64("lang").bitwiseXOR(F.shiftrightunsigned(F.xxhash64("w1"), 3)).bitwiseXOR(F.shiftrightunsigned(F.xxhash64("w2"), 7))
    place = hashed.bitwiseAND(F.lit(FILTER_BITS - 1))
    cells = (pairs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bits


def phrase_counts(docs: DataFrame, at_least: int) -> DataFrame:
    """`(lang, w1, w2, w3, n)` of all phrases found `at_least` times, and one row without words for all of a language.

    A triple is as rare as its rarer pair, so only triples of frequent pairs
    are dealt out. Which pairs are frequent is told by a filter of fixed size:
    the more of them there are, the more triples pass in vain, but none is lost.
    """
    def by_word(counts: DataFrame) -> DataFrame:
        found, words = F.col("phrase"), F.substring_index("phrase", "\t", -1)
        words_or_none = F.when(words != "", F.split(words, " "))
        return counts.select(found.substr(F.lit(1), F.length(found) - F.length(words) - 1).alias("lang"),
                             *(F.get(words_or_none, F.lit(k)).alias(word) for k, word in enumerate(WORDS)), "n")

    short = by_word(count_phrases(docs, at_least)).checkpoint()
    frequent = docs.sparkSession.sparkContext.broadcast(phrase_filter(short.where("w2 is not null")))
    return short.union(by_word(count_phrases(docs, at_least, frequent)))


def with_beginnings(phrases: DataFrame, order: list[Column], names: tuple[str, str, str]) -> DataFrame:
    """`phrases` with the counts of their first word and first two words in `order`, and of their most frequent extension.

    The rows are dealt out by ranges of the first two words, so a word that
    begins many phrases spans several tasks. Each task learns the last single
    word before its range from a list with one entry for each task.
    """
    keys = ["_u", "_v", "_w"]
    ordered = (phrases.select("*", *(column.alias(key) for column, key in zip(order, keys, strict=True)))
               .repartitionByRange("lang", "_u", "_v").sortWithinPartitions("lang", *keys).checkpoint()
               .withColumn("_task", F.spark_partition_id()))
    single = F.col("_u").isNotNull() & F.col("_v").isNull()
    last = ordered.where(single).groupBy("_task").agg(F.max(F.struct("lang", "_u", "n")).alias("last")).collect()
    before = sorted((row["_task"], row["last"]["n"]) for row in last)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = two = None
        pair, extension = None, 0   # the pair whose extensions are passing by
        for batch in batches:
            if one is None:
                one = next((n for task, n in reversed(before) if task < batch["_task"].iloc[0]), 0)
            rows = []
            for row in batch.drop(columns="_task").itertuples(index=False, name=None):
                (u, v, w), n = row[-3:], row[at]
                if w is not None:
                    extension = max(extension, n)
                    rows.append((*row[:-3], one, two, 0))
                    continue
                if pair:
                    rows.append((*pair, one, two, extension))
                    pair = None
                if v is not None:
                    pair, two, extension = row[:-3], n, 0
                else:
                    one = n if u is not None else one
                    rows.append((*row[:-3], n, 0, 0))
            yield pd.DataFrame(rows, columns=columns)
        if pair:
            yield pd.DataFrame([(*pair, one, two, extension)], columns=columns)

    at = phrases.columns.index("n")
    columns = [*phrases.columns, *names]
    fields = [f"{field.name} {field.dataType.simpleString()}" for field in phrases.schema]
    return ordered.mapInPandas(walk, ", ".join([*fields, *(f"{name} long" for name in names)]))


def collocations(docs: DataFrame, top: int = 2000, at_least: int = 10, absorbed_percent: int = 50) -> DataFrame:
    """`(lang, rank, phrase, a, l, r, n, score)`: the `top` phrases of every language.

    A phrase of two or three words found `a` >= `at_least` times is cut where
    a * a / (l * r) is lowest, `l` and `r` being the counts of the parts; its
    score is a million times that, rounded down. A pair goes if a triple
    around it is at least `absorbed_percent` as frequent. Equal scores are
    ordered by `a`, then by phrase. `n` is the number of words of the language.
    Rows without a language belong to `und`; null and blank texts have no
    words; repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, at_least).checkpoint()
    w1, w2, w3 = map(F.col, WORDS)
    read_on = with_beginnings(counts.where("w1 is not null"), [w1, w2, w3], ("first", "first_two", "longer_after"))
    read_back = with_beginnings(
        read_on, [F.coalesce(w3, w2, w1), F.when(w3.isNotNull(), w2).when(w2.isNotNull(), w1), F.when(w3.isNotNull(), w1)],
        ("last", "last_two", "longer_before"))

    def cut(place: int, left: str, right: str) -> Column:
        # Whole-number division of exact decimals; a part is never rarer than its phrase, so the quotient is small.
        a, l, r = (f"cast({name} as decimal(15, 0))" for name in ("n", left, right))
        return F.struct(F.expr(f"{a} * {a} * 1000000 div ({l} * {r})").alias("score"), F.lit(place).alias("place"),
                        F.col(left).alias("l"), F.col(right).alias("r"))

    absorbed = w3.isNull() & (F.greatest("longer_after", "longer_before") * 100 >= F.col("n") * absorbed_percent)
    scored = read_back.where(w2.isNotNull() & ~absorbed).select(
        "lang", F.concat_ws(" ", *WORDS).alias("phrase"), F.col("n").alias("a"),
        F.when(w3.isNull(), cut(1, "first", "last"))
        .otherwise(F.least(cut(1, "first", "last_two"), cut(2, "first_two", "last"))).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(counts.where("w1 is null").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
