"""Text quality as a probability, learnt from labelled documents.

A document becomes hashed n-grams of its words and of its word shapes
(``the&&&`` has the shape ``a&``), so decorated or shouted words count even
when the word itself was never seen, and so does a word said twice in a row. Logistic regression over them is
trained with follow-the-regularised-leader updates and scores a document as
one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import WordHashes, mix, shingles

BITS = 18
TRAINING_TEXTS = 8_000
STUTTER = np.uint64(1)   # stands for every pair of equal words, whichever word it is

_RUNS = ((re.compile(r"[^\W\d_]+"), lambda run: "A" if run[0].isupper() and len(run[0]) > 1 else "a"),
         (re.compile(r"\d+"), lambda run: "0"),
         (re.compile(r"([^\w\s])\1+"), lambda run: run[1]))


def word_shape(word: str) -> str:
    """The kinds of characters of a word in order, one sign for each run."""
    stem = word.rstrip(".,")
    if stem.isalpha():
        return ("A" if stem.isupper() and len(stem) > 1 else "a") + word[len(stem):]
    for pattern, sign in _RUNS:
        word = pattern.sub(sign, word)
    return word


class ShapeHashes(WordHashes):
    """Hash of a word's shape, remembered by word."""

    def __init__(self):
        super().__init__()
        self.by_shape = WordHashes()

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.by_shape["\0" + word_shape(word)]
        return value


class Features:
    """Hashed n-gram counts of a text, scaled to unit length; index 0 is the intercept."""

    def __init__(self, bits: int = BITS):
        self.mask = np.uint64((1 << bits) - 1)
        self.words, self.shapes = WordHashes(), ShapeHashes()

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        split = (text or "").split()
        words, shapes = self.words.of(split), self.shapes.of(split)
        grams = [mix(words), mix(shapes)]
        if len(split) > 1:
            stutter = np.full((words[1:] == words[:-1]).sum(), STUTTER)
            grams += [shingles(words, 2), shingles(shapes, 2), stutter]
        index, counts = np.unique(np.concatenate(grams) & self.mask, return_counts=True)
        values = counts / max(1.0, np.sqrt(np.square(counts, dtype=np.float64).sum()))
        return np.r_[0, index.astype(np.int64)], np.r_[1.0, values]


def train(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], size: int, passes: int = 6,
          alpha: float = 2.0, beta: float = 1.0, l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights after `passes` rounds of follow-the-regularised-leader updates."""
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    examples = list(examples)
    for _ in range(passes):
        for index, values, label in examples:
            now = weights(index)
            slope = (probability(now @ values) - label) * values
            grown = n[index] + slope**2
            np.add.at(z, index, slope - (np.sqrt(grown) - np.sqrt(n[index])) / alpha * now)
            n[index] = grown
    return weights(np.arange(size)).astype(np.float32)


def probability(margin):
    """The logistic function, of one margin or an array of them."""
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def labelled_sample(labels: DataFrame, label: str, texts: int = TRAINING_TEXTS) -> DataFrame:
    """At most `texts` labelled ids, drawn by a hash of the id so that every run draws the same."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))


def fit(docs: DataFrame, labels: DataFrame, label: str, texts: int = TRAINING_TEXTS,
        fitted: Callable[[list], np.ndarray] | None = None, features: type = Features) -> np.ndarray:
    """Learn weights for a 0/1 `label` of `labels` from the texts of `docs`.

    The model is fitted on a sample of at most `texts` labelled documents, so
    one task can hold their `features`; only the weights reach the driver.
    `fitted` turns the examples into weights and defaults to one binary model.
    Without a labelled text the weights are zero.
    """
    size = 1 << BITS
    fitted = fitted or (lambda examples: train(examples, size))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extractor = features()
        for batch in batches:
            found = [extractor.of(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "index": [index.astype(np.int32) for index, _ in found],
                                "share": [values.astype(np.float32) for _, values in found]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in batch.itertuples(index=False)]
        rows.sort(key=lambda row: (int(mix(np.array([row.doc_id], np.int64).view(np.uint64))[0]), len(row.index)))
        weights = fitted([(row.index.astype(np.int64), row.share, row.label) for row in rows])
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    sample = labelled_sample(labels, label, texts)
    learnt = (docs.select("doc_id", "text").join(sample, "doc_id")
              .mapInPandas(extract, "doc_id long, label int, index array<int>, share array<float>")
              .repartition(1).mapInPandas(learn, "weights binary").first())
    return np.frombuffer(learnt.weights, np.float32) if learnt else np.zeros(size, np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for every whole text; a null text counts as an empty one."""
    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features()
        for texts in batches:   # taken one by one, so that no second copy of the batch is held
            found = (features.of(text.as_py()) for text in texts)
            yield pa.array([probability(weights[index] @ values) for index, values in found], pa.float64())

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, never taught to a model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def classify_quality(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """`docs` with `held_out`, `score` and `predicted` (1 from a score of `accept`).

    Labels of held-out documents are not learnt from. Every row is scored:
    repeated rows get equal scores, empty and null texts that of an empty
    text. Columns of `docs` with the names of the new ones are replaced.
    """
    weights = fit(docs, labels.where(~held_out(F.col("doc_id"))), "quality")
    scored = docs.withColumns({"held_out": held_out(F.col("doc_id")), "score": score(F.col("text"), weights)})
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))
