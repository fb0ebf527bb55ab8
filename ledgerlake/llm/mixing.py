"""Weigh documents so that the corpus meets target shares of tokens by domain.

Few documents belong to one domain alone. A classifier taught by a labelled
table gives each document a probability for every domain, and its tokens
count for the domains in that proportion. Document rates are then fitted by
least squares: projected-gradient steps move every rate by the misses of its
domains and cut it off at zero, until expected totals meet the targets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlake.llm.quality_classifier import BITS, fit, probability, train, word_shape
from ledgerlake.llm.words import WordHashes
from ledgerlake.session import ensure_checkpoint_dir


class WordCodes(WordHashes):
    """For every word as written: a hash of it without case and closing
    punctuation in the low half, and one of its shape in the high half."""

    def __init__(self, bits: int):
        super().__init__()
        self.mask, self.by_shape = (1 << bits) - 1, WordHashes()

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        shape = self.by_shape["\0" + word_shape(word)] & self.mask
        value = self[word] = xxh3_64_intdigest(word.lower().strip(".,")) & self.mask | shape << 32
        return value


class WordPresence:
    """Which words and word shapes a text has; one rare word can decide a domain."""

    def __init__(self, bits: int = BITS):
        self.codes = WordCodes(bits)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        return self.of_words((text or "").split())

    def of_words(self, split: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = self.codes.of(list(set(split)))
        words = np.unique(codes & np.uint64(0xFFFFFFFF))
        shapes, counts = np.unique(codes >> np.uint64(32), return_counts=True)
        index = np.concatenate([[0], words.astype(np.int64), shapes.astype(np.int64)])
        return index, np.concatenate([np.ones(1 + len(words)), 3 * counts / max(1, len(codes))])


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """`docs` with `tokens`, its words, and `posteriors`, a probability for each of `domains`.

    `labelled(doc_id, domain)` teaches one model for each domain; their
    probabilities are scaled to a sum of one.
    """
    size = 1 << BITS
    codes = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    taught = labelled.withColumn("code", codes.cast("int")).where("code >= 0")

    def one_each(examples: list) -> np.ndarray:
        return np.concatenate([train([(index, values, int(label == code)) for index, values, label in examples], size,
                                     alpha=0.5, l1=0.02) for code in range(len(domains))])

    weights = fit(docs, taught, "code", fitted=one_each, features=WordPresence)
    weights = np.ascontiguousarray(np.resize(weights, len(domains) * size).reshape(len(domains), size).T)

    @F.pandas_udf("struct<tokens:long,posteriors:array<double>>")
    def belongs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = WordPresence()
        for texts in batches:
            tokens, margins = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(domains)))
            for row, text in enumerate(texts):
                split = (text or "").split()
                index, values = features.of_words(split)
                tokens[row], margins[row] = len(split), values @ weights[index]
            found = probability(margins)
            yield pd.DataFrame({"tokens": tokens, "posteriors": list(found / found.sum(axis=1, keepdims=True))})

    return docs.withColumn("_belongs", belongs("text")).withColumns(
        {"tokens": F.col("_belongs.tokens"), "posteriors": F.col("_belongs.posteriors")}).drop("_belongs")


def _reachable_total(weighed: DataFrame, share: list[float], most: float, close: float) -> float:
    """The largest total of tokens whose domains meet `share` as well as any smaller total's would, at rates up to `most`.

    Documents with nearly equal posteriors are summed up first, into at most
    some ten thousand groups.
    """
    levels = max(n for n in range(2, 51) if n == 2 or comb(n + len(share) - 1, n) <= 10_000)
    parts = [F.sum(F.col("tokens") * F.get("posteriors", F.lit(k))) for k in range(len(share))]
    cell = F.transform("posteriors", lambda part: F.round(part * levels).cast("int"))
    groups = weighed.where("tokens > 0").groupBy(cell).agg(F.array(*parts).alias("parts")).collect()
    tokens = np.array([row["parts"] for row in groups]).reshape(-1, len(share))
    start, wanted = tokens.sum(axis=0), np.array(share)
    there, every = start > 0, tokens.sum()
    if not every:
        return 0.0
    posteriors = tokens / tokens.sum(axis=1, keepdims=True)

    def miss(total: float) -> float:
        rate = np.full(len(tokens), min(most, total / every))
        for _ in range(1000):
            off = np.where(there, (rate @ tokens - total * wanted) / np.where(there, start, 1), 0)
            rate = np.clip(rate - posteriors @ off, 0, most)
        return np.abs(rate @ tokens - total * wanted)[there].max() / total

    if miss(every) <= close:
        return every
    low, high = 0.0, every
    least = miss(every * 1e-3)
    for _ in range(12):
        middle = (low + high) / 2
        low, high = (middle, high) if miss(middle) <= least + close else (low, middle)
    return low or every


def fit_rates(weighed: DataFrame, targets: dict[str, float], most: float | None = None,
              close: float = 1e-3, steps: int = 60) -> Column:
    """The rate of each row of `weighed(tokens, posteriors)`, as an expression over these columns.

    Rates start at one and stay between zero and `most`. Expected tokens by
    domain meet the shares `targets` of all tokens within `close`, or come as
    near as the posteriors allow. Where `most` keeps a domain from growing to
    its share, the shares are those of a smaller total. A domain without tokens
    is left out.
    """
    share = [weight / sum(targets.values()) for weight in targets.values()]
    rate = F.lit(1.0)

    def totals(rate: Column) -> list[float]:
        row = weighed.agg(*(F.sum(F.col("tokens") * rate * F.get("posteriors", F.lit(k))) for k in range(len(share)))).first()
        return [value or 0.0 for value in row]

    start = now = totals(rate)
    every = sum(start) if most is None else _reachable_total(weighed, share, float(most), close)
    for _ in range(steps if every else 0):
        misses = [(have - every * part) / first if first else 0.0
                  for have, part, first in zip(now, share, start, strict=True)]
        step = sum((F.get("posteriors", F.lit(k)) * miss for k, miss in enumerate(misses)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - step)
        rate = F.least(F.lit(float(most)), rate) if most is not None else rate
        was, now = now, totals(rate)
        if max(abs(new - old) for new, old in zip(now, was, strict=True)) <= close * every / 10:
            break
    return rate


def supplied_targets(weighed: DataFrame, targets: dict[str, float]) -> dict[str, float]:
    """`targets` as far as documents can meet them without being repeated.

    The domain with the largest target stays whole. The others get their share
    next to it or, where they have too few tokens, all they have.
    """
    found = weighed.agg(*(F.sum(F.col("tokens") * F.get("posteriors", F.lit(k))) for k in range(len(targets)))).first()
    have = dict(zip(targets, (value or 0.0 for value in found), strict=True))
    main = max(targets, key=targets.get)
    if not have[main]:
        return targets
    return {name: min(have[name], have[main] * share / targets[main]) for name, share in targets.items()}


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float | None = None) -> DataFrame:
    """`docs` without its text, with `tokens`, `posteriors` (in the order of `targets`) and `rate`.

    Every row gets a rate: how often to take the document for the expected
    tokens of the domains to meet their target shares of the present total. With
    `most`, a domain too short for its share does not reduce the others.
    Null and blank texts have no tokens and the rate of an empty text;
    repeated rows get equal rates.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    weighed = domain_posteriors(docs, labelled, list(targets)).drop("text").checkpoint()
    if most is not None:
        targets = supplied_targets(weighed, targets)
    return weighed.withColumn("rate", fit_rates(weighed, targets, most))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The documents of `docs` that the rates choose, each at most once.

    A document stays if its rate exceeds its place in a fixed pseudo-random
    order by id; at a rate of one it always does. Rows without an id stay, and
    rows that share an id with another text are judged one by one.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    rates = mixing_rates(keyed.select("doc_id", "_text_key", "text"), labelled, targets, most=1.0)
    place = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_003)) / 1_000_003
    left_out = rates.where(F.col("rate") <= place).select("doc_id", "_text_key").distinct()
    return keyed.join(left_out, ["doc_id", "_text_key"], "left_anti").select(docs.columns)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domains told by quality and toxicity labels: rough, toxic or clean."""
    domain = F.when(F.col("quality") == 0, "rough").when(F.col("toxic") == 1, "toxic").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")
