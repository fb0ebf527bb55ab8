"""Scan text versions for secrets once per distinct text.

Every version is addressed by the digest of its text. A ledger remembers
which digest was scanned under which version of the rules and what was
found; only unseen pairs are scanned, and findings are joined back to every
path that ever held the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of `pattern` whose `group` has `at_least` characters."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULE_VERSION = "1"
LEDGER = "blob string, rule_version string, found array<struct<start:long,rule:int,kind:string,end:long>>"


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`(blob, found)` for every row of `blobs(blob, text)`: spans in code points,
    end exclusive, ordered by start and then by rule."""
    def matches(number: int, rule: Rule):
        text, pattern = F.col("text"), F.lit(rule.pattern)
        parts = F.struct(F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"),
                         F.lit(rule.at_least).alias("at_least"), F.split(text, rule.pattern, -1).alias("between"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
        return F.when(text.rlike(rule.pattern), parts)

    by_rule = blobs.select("blob", F.explode(F.filter(
        F.array(*(matches(number, rule) for number, rule in enumerate(rules))), lambda hit: hit.isNotNull())).alias("hit"))
    each = by_rule.select("blob", "hit.rule", "hit.kind", "hit.at_least", F.posexplode(
        F.arrays_zip(F.slice("hit.between", 1, F.size("hit.whole")), "hit.whole", "hit.part")).alias("n", "match")) \
        .toDF("blob", "rule", "kind", "at_least", "n", "match") \
        .select("blob", "rule", "kind", "at_least", "n", *(F.col("match").getField(name).alias(alias) for name, alias in
                                                          (("0", "between"), ("whole", "whole"), ("part", "part"))))
    upto = Window.partitionBy("blob", "rule").orderBy("n")
    end = F.sum(F.length("between") + F.length("whole")).over(upto)
    spans = each.withColumn("end", end).where(F.length("part") >= F.col("at_least"))
    found = spans.groupBy("blob").agg(F.sort_array(F.collect_list(
        F.struct((F.col("end") - F.length("whole")).alias("start"), "rule", "kind", "end"))).alias("found"))
    return blobs.select("blob").join(found, "blob", "left").select("blob", F.coalesce("found", F.array()).alias("found"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                  rule_version: str = RULE_VERSION) -> DataFrame:
    """`versions(path, text)` as `(path, blob, found)`, each distinct text scanned once ever.

    `ledger` is a folder that this function appends to and that may not exist
    yet; give changed rules a new `rule_version` and all texts are scanned
    again. A null text counts as an empty one. Every row comes back, repeated
    ones and those without a path included; a text without secrets has an
    empty `found`.
    """
    spark = versions.sparkSession
    hashed = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    try:
        seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == rule_version)
        unseen = hashed.join(seen.select("blob"), "blob", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        unseen = hashed
    scanned = scan(unseen.groupBy("blob").agg(F.first("text").alias("text")), rules)
    scanned.select("blob", F.lit(rule_version).alias("rule_version"), "found").write.mode("append").parquet(ledger)
    # Two runs at once may both have scanned a text; either row says the same.
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == rule_version) \
        .groupBy("blob").agg(F.first("found").alias("found"))
    return hashed.select("path", "blob").join(known, "blob").select("path", "blob", "found")


def by_rules(found: Column, rules: tuple[Rule, ...]) -> Column:
    """The spans that some of `rules` found."""
    kinds = [rule.kind for rule in rules]
    return F.filter(found, lambda span: span["kind"].isin(kinds))


def listed(found: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(found, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
