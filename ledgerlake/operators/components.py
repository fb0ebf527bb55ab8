"""Connected components of a table of links, and rows that contest unique values, without gathering them anywhere."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `links(a, b)`; a component is named by its lowest node.

    Each round every node hears the lowest name among its neighbours and then
    takes over the name its own name has by now, which halves the distance
    left to go. Rounds are checkpointed, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.where("a <> b").selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))").checkpoint()
    names = both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")).checkpoint()
    moved = 1
    while moved:
        heard = (both.join(names.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard")))
        nearer = names.join(heard, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "heard").alias("component"))
        onward = names.select(F.col("node").alias("component"), F.col("component").alias("onward"))
        names = nearer.join(onward, "component").select(
            "node", "was", F.least("component", "onward").alias("component")).checkpoint()
        moved = names.where("component <> was").count()
        names = names.select("node", "component")
    return names


def _take_in_order(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Accept rows, sorted by group and seq, that share no value with an accepted one of their group."""
    group, taken = None, set()
    for batch in batches:
        clashes = []
        for now, *values in zip(batch["group"], *(batch[key] for key in keys), strict=True):
            if now != group:
                group, taken = now, set()
            held = list(zip(keys, values, strict=True))
            clash = next((key for key, value in held if (key, value) in taken), None)
            if clash is None:
                taken.update(held)
            clashes.append(clash)
        yield pd.DataFrame({"seq": batch["seq"], "clash": pd.Series(clashes, dtype="object")})


def first_come(rows: DataFrame, keys: list[str]) -> DataFrame:
    """`(seq, clash)` of rows taken in seq order: the first of `keys` whose value an accepted row has, or null.

    Only accepted rows block a value for later ones. Each key column tells a
    value by the lowest seq that has it. Rows alone with all their values are
    left out; the others form groups linked by values, and each group is
    settled in one pass. Linking takes jobs by the logarithm of the longest chain.
    """
    links = [rows.select(F.col("seq").alias("a"), F.col(key).alias("b")) for key in keys]
    groups = connected_components(reduce(DataFrame.union, links))
    return (rows.join(groups.select(F.col("node").alias("seq"), F.col("component").alias("group")), "seq")
            .repartition("group").sortWithinPartitions("group", "seq")
            .mapInPandas(lambda batches: _take_in_order(batches, keys), "seq long, clash string").checkpoint())
