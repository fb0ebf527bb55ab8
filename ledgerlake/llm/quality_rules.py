"""Readable quality rules, learnt from labelled text statistics.

Sequential covering: a rule grows threshold by threshold until it holds for
low-quality texts only, is pruned on labelled texts it has not seen, and the
texts it covers are set aside before the next rule. The finished list is one
ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

_GAP = r"[\x20\x09-\x0D]+"
# None of them depends on the language: words of clean German are longer than those of clean English.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with counts of its whole texts; null and blank texts have none of anything.

    `n_words`, `word_chars`; `n_symbols` out of ``#*$%&|<>``;
    `n_exclamations`; `n_dup_lines`, lines with a word that equal an earlier
    line; `n_repeat_words`, words inside a run of three words that the text
    holds more than once. Columns of `docs` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("_words", F.filter(F.split(text, _GAP), lambda word: word != ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_exclamations": (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long"),
        "_lines": lines,
        # Every run of three words as a hash and its place, equal runs side by side.
        "_runs": F.when(F.size("_words") < 3, F.array().cast("array<struct<run:long,place:int>>")).otherwise(F.sort_array(
            F.transform(F.arrays_zip(F.slice("_words", 1, F.size("_words") - 2).alias("a"),
                                     F.slice("_words", 2, F.size("_words") - 2).alias("b"),
                                     F.slice("_words", 3, F.size("_words") - 2).alias("c")),
                        lambda run, place: F.struct(F.xxhash64(run).alias("run"), place.alias("place"))))),
    }).drop("_words")

    def twice(run: Column, at: Column) -> Column:
        beside = [F.get(F.col("_runs"), at + step)["run"] for step in (-1, 1)]
        return F.coalesce(beside[0] == run["run"], F.lit(False)) | F.coalesce(beside[1] == run["run"], F.lit(False))

    placed = counted.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_places": F.sort_array(F.transform(F.filter("_runs", twice), lambda run: run["place"])),
    }).drop("_lines", "_runs")
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda sofar, place: F.struct((sofar["words"] + F.least(F.lit(3), place - sofar["last"])).alias("words"),
                                      place.alias("last")), lambda sofar: sofar["words"])
    return placed.withColumn("n_repeat_words", covered.cast("long")).drop("_places")


@dataclass(frozen=True)
class Condition:
    """A measure at or above a threshold, or else below it."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.above else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether all of a rule's conditions hold; a rule without any always does."""
    return F.expr(" and ".join(f"({condition})" for condition in rule) or "true")


def verdict(rules: list[Rule]) -> Column:
    """False for texts that a rule covers, in order of the list, and true for all others."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(holds(rule), F.lit(False)).otherwise(kept)
    return kept


def _grow(rows: DataFrame, cuts: dict[str, list[float]], longest: int) -> Rule:
    """Add the condition that gains most information until only low quality is left."""
    rule: Rule = ()
    while len(rule) < longest:
        bins = F.array(*(F.struct(F.lit(measure).alias("measure"), F.expr(
            f"size(filter(array({', '.join(f'{cut!r}D' for cut in at)}), cut -> cut <= {MEASURES[measure]}))")
            .alias("bin")) for measure, at in cuts.items()))
        counts = (rows.where(holds(rule)).select("bad", F.explode(bins).alias("at")).groupBy("at.measure", "at.bin")
                  .agg(F.count_if("bad").alias("bad"), F.count("*").alias("all")).collect())
        one = next(iter(cuts))
        bad, every = (sum(row[name] for row in counts if row["measure"] == one) for name in ("bad", "all"))
        if not bad or bad == every:
            break
        best, found = 0.0, None
        for measure, at in cuts.items():
            mine = [row for row in counts if row["measure"] == measure]
            for place, cut in enumerate(at, 1):
                for above in (True, False):
                    side = [row for row in mine if (row["bin"] >= place) == above]
                    hit, size = sum(row["bad"] for row in side), sum(row["all"] for row in side)
                    gain = hit * (log2(hit / size) - log2(bad / every)) if hit else 0.0
                    if gain > best + 1e-9:
                        best, found = gain, Condition(measure, above, cut)
        if not found:
            break
        rule += (found,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The beginning of the rule that tells low quality best on texts it was not grown on, or nothing."""
    starts = [rule[:size] for size in range(1, len(rule) + 1)]
    counts = rows.agg(*(F.count_if(holds(start) & kind).alias(f"{name}{size}") for size, start in enumerate(starts)
                        for name, kind in (("bad", F.col("bad")), ("good", ~F.col("bad"))))).first()
    worth = [(counts[f"bad{size}"] - counts[f"good{size}"]) / (counts[f"bad{size}"] + counts[f"good{size}"] + 1)
             for size in range(len(starts))]
    best = max(range(len(starts)), key=lambda size: worth[size])
    return starts[best] if worth[best] > 0 else ()


def learn_rules(labelled: DataFrame, most: int = 12, longest: int = 4) -> list[Rule]:
    """Rules for low quality from `labelled(doc_id, quality, ...)` with the counts of `text_statistics`.

    Two thirds of the texts, by a hash of the id, grow the rules and the rest
    prunes them. Rows without a label teach nothing; without low-quality texts
    there are no rules.
    """
    rows = labelled.where("quality is not null").withColumns(
        {"bad": F.col("quality") == 0, "prunes": F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0})
    # Quantiles of either kind, with its least and greatest value: the rarer kind has cuts of its own,
    # and a gap between the kinds always has one at its edge.
    points = F.array(*(F.lit(step / 100) for step in range(101)))
    quantiles = rows.groupBy("bad").agg(*(F.percentile_approx(F.expr(by), points, 10_000).alias(measure)
                                          for measure, by in MEASURES.items())).collect()
    cuts = {measure: sorted({cut for kind in quantiles for cut in kind[measure] or []}) for measure in MEASURES}
    rules: list[Rule] = []
    while any(cuts.values()) and len(rules) < most:
        left = rows.where(verdict(rules))
        rule = _grow(left.where("not prunes"), cuts, longest)
        rule = _prune(left.where("prunes"), rule) if rule else ()
        if not rule:
            break
        rules.append(rule)
    return rules


def judge(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """`(doc_id, counts..., base_failed, kept)` for every row of `docs`, and the rules behind `kept`.

    Texts under 50 words, null and empty ones included, and those of which
    over half repeats itself fail outright; the learnt list judges the others.
    One labelled document in five, by the checksum of its id, is left for
    testing. Repeated rows get equal verdicts; of several labels for one id
    the highest counts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations"]
    known = text_statistics(docs.select("doc_id", "text")).select("doc_id", *counts).checkpoint()
    taught = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    judged = known.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    rules = learn_rules(judged.where("not base_failed").join(taught, "doc_id").checkpoint())
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules)), rules
