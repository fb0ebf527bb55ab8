"""Loading a table as a database with its constraints on would: row by row, refusing what breaks them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import ci_ai
from ledgerlake.operators.components import first_come
from ledgerlake.operators.integrity import FOREIGN_KEYS, ROW_RULE_TABLES, UNIQUE_KEYS, breaks_rules, look_up
from ledgerlake.operators.ranking import row_positions
from ledgerlake.schemas import key_columns
from ledgerlake.session import ensure_checkpoint_dir

FEW_ROWS = 1_000_000   # small enough to be sent to every executor


def _found(rows: DataFrame) -> tuple[DataFrame, bool]:
    """`rows`, computed now, and whether they are few: a join with those leaves the other table in its place."""
    rows = rows.checkpoint()
    few = rows.count() <= FEW_ROWS
    return F.broadcast(rows) if few else rows, few


def _complete(key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in key])


def _repeated(rows: DataFrame, keys: list[list[str]]) -> DataFrame:
    """`at` of the rows that repeat a key value of a row loaded before them.

    Only rows that share a value with a different row are looked at. Most are
    settled by the first holder of their value; what remains are chains, in
    which a refused row leaves its values to later ones.
    """
    types = dict(rows.dtypes)
    as_text = ci_ai if any(types[name] == "string" for key in keys for name in key) else F.col
    values = [F.when(_complete(key), F.struct(F.lit(number).alias("key"), F.concat_ws(":", *key).alias("value")))
              for number, key in enumerate(keys)]
    claims = (rows.where(~F.col("broken")).select("at", "orphan", F.explode(F.array(*values)).alias("claim")).where("claim IS NOT NULL")
              .select("at", "orphan", "claim.key", "claim.value").withColumn("value", as_text("value")))
    shared, _ = _found(claims.groupBy("key", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    claims = claims.join(shared, ["key", "value"]).checkpoint()
    if claims.isEmpty():
        return claims.select("at")

    order = row_positions(claims.select("at").distinct(), "at", "seq")
    claims = claims.join(order, "at")
    first = claims.where(~F.col("orphan")).groupBy("key", "value").agg(F.min("seq").alias("first"))
    claims = claims.join(first, ["key", "value"]).select("at", "seq", "orphan", "key", "first").checkpoint()
    names = [f"key_{number}" for number in range(len(keys))]
    able = claims.where(~F.col("orphan")).groupBy("seq").agg(*(
        F.coalesce(F.max(F.when(F.col("key") == number, F.col("first"))), F.col("seq")).alias(name)
        for number, name in enumerate(names)))
    loaded = able.where(reduce(lambda a, b: a & b, [F.col(name) == F.col("seq") for name in names])).select("seq")
    if len(keys) > 1:
        open_rows = able
        for name in names:
            open_rows = open_rows.join(loaded.withColumnRenamed("seq", name), name, "left_anti")
        loaded = loaded.union(first_come(open_rows.checkpoint(), names).where(F.col("clash").isNull()).select("seq"))
    holders = claims.where(~F.col("orphan")).join(loaded, "seq").select("key", "first", F.col("seq").alias("holder"))
    return claims.join(holders, ["key", "first"]).where("holder < seq").select("at").distinct()


def _mark_orphans(rows: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """`rows` with `orphan`: whether one refers to a row that is not loaded.

    Each value is looked up once, however many rows have it. Those that are
    missing are few as a rule, so the rows need not move to learn of them.
    """
    references = [key[1:] for key in FOREIGN_KEYS if key[0] == table]
    if not references:
        return rows.withColumn("orphan", F.lit(False))
    values = [F.struct(F.lit(number).alias("reference"), F.col(column).alias("value")) for number, (column, _, _) in enumerate(references)]
    used = rows.select(F.explode(F.array(*values)).alias("used")).select("used.*").where("value IS NOT NULL").distinct()
    known = [loaded[parent].select(F.lit(number).alias("reference"), F.col(key).alias("value"))
             for number, (_, parent, key) in enumerate(references)]
    missing, few = _found(used.join(reduce(DataFrame.union, known), ["reference", "value"], "left_anti"))
    orphan = F.lit(False)
    for number, (column, _, _) in enumerate(references):
        lost = missing.where(F.col("reference") == number).select(F.col("value").alias(column), F.lit(True).alias(f"missing_{number}"))
        rows = look_up(rows, column, lost)
        orphan = orphan | F.col(f"missing_{number}").isNotNull()
    rows = rows.withColumn("orphan", orphan)
    return rows if few else rows.checkpoint()


def judge_rows(table: str, rows: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Which rows of a table load after the tables it refers to, and why the others do not.

    Rows load in the order of their first column. One is refused if it breaks a
    row rule (RULE), repeats a key value of a row loaded before it (KEY), or
    refers to a row that is not loaded (REFERENCE), whichever comes first.
    Refused rows block nothing, and nulls neither collide nor lack a reference.
    Returns each distinct row with `reason`, `n_loaded` and `n_refused`; of
    identical rows with a key one loads, and the others repeat it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    columns = rows.columns
    keys = [key for name, key in UNIQUE_KEYS if name == table]
    judged = _mark_orphans(rows.groupBy(*columns).agg(F.count("*").alias("n")).checkpoint(), table, loaded).select(
        *columns, "n", (breaks_rules(table) if table in ROW_RULE_TABLES else F.lit(False)).alias("broken"), "orphan",
        F.struct(*key_columns(table), F.xxhash64(*columns).alias("row")).alias("at"))
    repeated, few = _found(_repeated(judged, keys).withColumn("repeated", F.lit(True)))
    judged = judged.join(repeated, "at", "left")
    judged = judged if few else judged.checkpoint()   # a join that moves all rows is done once
    reason = F.when(F.col("broken"), "RULE").when(F.col("repeated"), "KEY").when(F.col("orphan"), "REFERENCE")
    one = reduce(lambda a, b: a | b, [_complete(key) for key in keys])
    n_loaded = F.when(reason.isNotNull(), 0).when(one, 1).otherwise(F.col("n"))
    return judged.select(*columns, F.when(reason.isNull() & (n_loaded < F.col("n")), "KEY").otherwise(reason).alias("reason"),
                         n_loaded.alias("n_loaded"), (F.col("n") - n_loaded).alias("n_refused"))
