"""Find benchmark items quoted in training documents.

Every benchmark item gets a 64-bit SimHash of its weighted word shingles.
Documents are read through windows as long as the items; a window's SimHash
is looked up in an index of `radius + 1` bit blocks. Two fingerprints that
differ in at most `radius` bits agree in at least one block, so the index
misses none of them. The weighted similarity of the shingles then decides.

Only windows that share a shingle with an item are fingerprinted: all others
have a similarity of zero.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import WordHashes, numbered, overlap, shingles

WORDS, THRESHOLD = 5, 0.8
RADIUS = 23                  # at a similarity of 0.8, 10 bits differ on average, with a deviation of 3
ITEM_CHARS_AT_ONCE = 20_000_000


def simhash(bag: np.ndarray) -> int:
    """64 bits, each the majority vote of that bit over the bag's shingles, copies included."""
    bits = np.unpackbits(bag.view(np.uint8).reshape(-1, 8), axis=1)
    votes = 2 * bits.sum(axis=0, dtype=np.int64) > len(bag)
    return int(np.packbits(votes).view(np.uint64)[0])


class BlockIndex:
    """Fingerprints by each of `radius + 1` blocks of their bits."""

    def __init__(self, prints: dict[int, int], radius: int):
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(int(low), (1 << int(high - low)) - 1) for low, high in zip(edges, edges[1:], strict=False)]
        self.prints, self.radius = prints, radius
        self.found: list[dict[int, set[int]]] = [defaultdict(set) for _ in self.blocks]
        for key, fingerprint in prints.items():
            for table, (shift, mask) in zip(self.found, self.blocks, strict=True):
                table[fingerprint >> shift & mask].add(key)

    def near(self, fingerprint: int) -> list[int]:
        """Keys whose fingerprints differ from this one in at most `radius` bits."""
        keys: set[int] = set()
        for table, (shift, mask) in zip(self.found, self.blocks, strict=True):
            keys |= table.get(fingerprint >> shift & mask, set())
        return [key for key in keys if (self.prints[key] ^ fingerprint).bit_count() <= self.radius]


class Benchmark:
    """Items of one benchmark part, ready to be looked for in documents."""

    def __init__(self, items: list[tuple[int, str]], words: int, threshold: float, radius: int):
        self.hashes, self.threshold = WordHashes(), threshold
        self.by_width: dict[int, dict[int, dict[int, np.ndarray]]] = defaultdict(lambda: defaultdict(dict))
        for key, (_, text) in enumerate(items):
            split = text.lower().split()
            if split:
                width = min(words, len(split))
                self.by_width[width][len(split)][key] = shingles(self.hashes.of(split), width)
        self.indexes = {(width, size): BlockIndex({key: simhash(bag) for key, bag in bags.items()}, radius)
                        for width, sizes in self.by_width.items() for size, bags in sizes.items()}
        self.bags = {key: numbered(bag) for sizes in self.by_width.values() for bags in sizes.values()
                     for key, bag in bags.items()}
        self.places = {}
        for width, sizes in self.by_width.items():
            rows = [(value, size, place) for size, bags in sizes.items() for bag in bags.values()
                    for place, value in enumerate(bag.tolist())]
            rows = sorted(set(rows))
            known = np.array([row[0] for row in rows], np.uint64)
            marks = np.zeros(1 << max(16, (8 * len(rows)).bit_length()), bool)
            marks[known & np.uint64(len(marks) - 1)] = True
            self.places[width] = known, np.array([row[1:] for row in rows], np.int64), marks

    def quotes(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """`(item, first word, words, similarity)`: the best window of every item that the text quotes."""
        split = (text or "").lower().split()
        hashes = self.hashes.of(split)
        best: dict[int, tuple[int, int, float]] = {}
        for width, (known, places, marks) in self.places.items():
            if len(split) < width:
                continue
            bag = shingles(hashes, width)
            at = np.flatnonzero(marks[bag & np.uint64(len(marks) - 1)])
            low, high = np.searchsorted(known, bag[at], "left"), np.searchsorted(known, bag[at], "right")
            windows = {(max(0, int(start) - int(place)), int(size))
                       for start, first, last in zip(at, low, high, strict=True)
                       for size, place in places[first:last]}
            for start, size in sorted(windows):
                window = bag[start : start + size - width + 1]
                ready = None
                for key in self.indexes[width, size].near(simhash(window)):
                    ready = numbered(window) if ready is None else ready
                    alike = overlap(self.bags[key], ready)
                    if alike >= self.threshold and alike > best.get(key, (0, 0, 0.0))[2]:
                        best[key] = start, min(size, len(split) - start), alike
        return [(key, *found) for key, found in sorted(best.items())]


def benchmark_quotes(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, threshold: float = THRESHOLD,
                     radius: int = RADIUS, chars_at_once: int = ITEM_CHARS_AT_ONCE) -> DataFrame:
    """`(doc_id, item_id, start_word, n_words, similarity)` for every item a document quotes.

    Words are compared without case. An item is quoted where a window as long
    as the item has a weighted Jaccard similarity of `threshold` or more over
    `words`-word shingles (items of fewer words count as one shingle); the
    earliest of its best windows is reported. Null and blank texts quote
    nothing, blank items are quoted nowhere, repeated rows are each reported.

    Tasks hold the items, so a benchmark of more than `chars_at_once`
    characters is split by a hash of its items and each part gets a pass over
    the documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // chars_at_once) or 1
    schema = "doc_id long, item_id long, start_word long, n_words long, similarity double"
    found = []
    for part in range(parts):
        held = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
                .orderBy("item_id", "text").collect()]

        def scan(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            known = Benchmark(held, words, threshold, radius)
            for batch in batches:
                rows = [(doc_id, held[item][0], *where) for doc_id, text in
                        zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True)
                        for item, *where in known.quotes(text)]
                frame = pd.DataFrame(rows, columns=["doc_id", "item_id", "start_word", "n_words", "similarity"])
                yield frame.astype({"doc_id": "Int64", "item_id": "Int64"})

        found.append(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, schema))
    quotes = found[0]
    for more in found[1:]:
        quotes = quotes.union(more)
    return quotes


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """`docs` without the rows whose text quotes a benchmark item, whatever their ids."""
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    quoting = benchmark_quotes(keyed.select(F.col("_text_key").alias("doc_id"), "text"), benchmark, **options)
    return keyed.join(quoting.select(F.col("doc_id").alias("_text_key")).distinct(), "_text_key", "left_anti").select(docs.columns)
