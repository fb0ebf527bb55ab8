"""Data-quality jobs for the rules Parquet does not enforce.

Row rules (required values, ranges, lookup codes, text lengths), primary
and unique keys, foreign keys, settlement links, and cascading deletes.
Every check is a filter, an aggregation or an anti join over whole tables;
results are violation rows, never a collected list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import ci_ai, trim_edges
from ledgerlake.schemas import (ADMIN_ROLE, APPROVED, ROLE_NAMES, SCHEMAS, STATUS_NAMES, TYPE_NAMES,
                                key_columns, not_null_columns)

# Tables whose row rules are checked.
ROW_RULE_TABLES = ["users", "assets", "portfolios", "holdings", "trade_requests",
                   "trade_ledger", "market_news"]

# Maximum text length in characters, per (table, column).
MAX_LENGTHS = {
    ("users", "username"): 50, ("users", "email"): 100, ("users", "password_hash"): 255,
    ("assets", "symbol"): 20, ("assets", "name"): 100, ("assets", "asset_type"): 50,
    ("portfolios", "name"): 100,
    ("market_news", "headline"): 255, ("market_news", "source"): 100,
}


def _range_rules(table: str) -> list[tuple[str, Column]]:
    """(column, condition that must hold) for value-range and code rules."""
    rules = {
        "assets": [("current_price", F.col("current_price") >= 0)],
        "holdings": [("quantity", F.col("quantity") >= 0)],
        "trade_requests": [("quantity", F.col("quantity") > 0),
                           ("requested_price", F.col("requested_price") > 0),
                           ("type_id", F.col("type_id").isin(list(TYPE_NAMES))),
                           ("status_id", F.col("status_id").isin(list(STATUS_NAMES)))],
        "trade_ledger": [("quantity", F.col("quantity") > 0),
                         ("type_id", F.col("type_id").isin(list(TYPE_NAMES)))],
        "users": [("role_id", F.col("role_id").isin(list(ROLE_NAMES)))],
    }
    return rules.get(table, [])


def row_key(table: str) -> Column:
    """The primary key of a row as text, such as '5', or '5:7' where it has two columns."""
    parts = [F.col(name).cast("string") for name in key_columns(table)]
    return F.concat_ws(":", *parts) if len(parts) > 1 else parts[0]


def check_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table, row key, column, rule) broken.

    All rules of a table are evaluated in one pass: an array of the broken
    rule names per row, exploded. Nulls break only NOT_NULL.
    """
    out = []
    for table in ROW_RULE_TABLES:
        if table not in tables:
            continue
        broken = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                     F.lit("NOT_NULL").alias("rule")))
                  for c in not_null_columns(table)]
        broken += [F.when(~cond, F.struct(F.lit(c).alias("column_name"), F.lit("RANGE").alias("rule")))
                   for c, cond in _range_rules(table)]
        broken += [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                    F.lit("LENGTH").alias("rule")))
                   for (t, c), n in MAX_LENGTHS.items() if t == table]
        rows = (tables[table]
                .select(row_key(table).alias("row_key"),
                        F.explode(F.array_compact(F.array(*broken))).alias("b"))
                .select(F.lit(table).alias("table_name"), "row_key",
                        F.col("b.column_name").alias("column_name"), F.col("b.rule").alias("rule")))
        out.append(rows)
    return reduce(DataFrame.unionByName, out).distinct()


def breaks_rules(table: str) -> Column:
    """Whether a row of ``table`` breaks one of its row rules; never null."""
    broken = [F.col(c).isNull() for c in not_null_columns(table)]
    broken += [F.coalesce(~cond, F.lit(False)) for _, cond in _range_rules(table)]
    broken += [F.coalesce(F.length(c) > n, F.lit(False))
               for (t, c), n in MAX_LENGTHS.items() if t == table]
    return reduce(lambda a, b: a | b, broken, F.lit(False))


def valid_rows(df: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` that break none of its row rules."""
    return df.where(~breaks_rules(table))


def keep_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key value, the one with the smallest ``order``.

    Rows with a null key are all kept: nulls never collide. The choice is a
    ``min_by`` aggregate, combined on every partition before the shuffle,
    so a key held by a great many rows costs one small record per partition.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    others = [c for c in df.columns if c not in keys]
    first = (df.where(present).groupBy(*keys)
             .agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
             .select(*keys, "_row.*"))
    return first.select(*df.columns).unionByName(df.where(~present))


# Primary and unique keys, per table.
UNIQUE_KEYS = [
    ("users", ["user_id"]), ("users", ["username"]), ("users", ["email"]),
    ("assets", ["asset_id"]), ("assets", ["symbol"]),
    ("portfolios", ["portfolio_id"]),
    ("holdings", ["portfolio_id", "asset_id"]),
    ("trade_requests", ["request_id"]),
    ("trade_ledger", ["transaction_id"]), ("trade_ledger", ["request_id"]),
    ("audit_logs", ["log_id"]),
    ("market_news", ["news_id"]),
    ("market_news_assets", ["news_id", "asset_id"]),
]


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows; text compares ignoring case and accents."""
    out = []
    for table, cols in UNIQUE_KEYS:
        if table not in tables:
            continue
        df = tables[table]
        types = dict(df.dtypes)
        groups = [ci_ai(c).alias(f"_k{i}") if types[c] == "string" else F.col(c).alias(f"_k{i}")
                  for i, c in enumerate(cols)]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        # Only text has spellings to choose from; an id is its own value, so
        # that each of the many ids costs no more than a counter.
        spellings = {i: F.min(c).alias(f"_v{i}") for i, c in enumerate(cols) if types[c] == "string"}
        agg = df.where(present).groupBy(*groups).agg(F.count(F.lit(1)).alias("n_rows"), *spellings.values())
        out.append(agg.where(F.col("n_rows") >= 2).select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
            F.concat_ws(":", *[F.col(f"_v{i}" if i in spellings else f"_k{i}").cast("string")
                               for i in range(len(cols))]).alias("key_value"),
            "n_rows"))
    return reduce(DataFrame.unionByName, out)


# Foreign keys: (table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("portfolios", "user_id", "users", "user_id"),
    ("trade_requests", "user_id", "users", "user_id"),
    ("audit_logs", "admin_id", "users", "user_id"),
    ("holdings", "portfolio_id", "portfolios", "portfolio_id"),
    ("trade_requests", "portfolio_id", "portfolios", "portfolio_id"),
    ("trade_ledger", "portfolio_id", "portfolios", "portfolio_id"),
    ("holdings", "asset_id", "assets", "asset_id"),
    ("trade_requests", "asset_id", "assets", "asset_id"),
    ("trade_ledger", "asset_id", "assets", "asset_id"),
    ("market_news_assets", "asset_id", "assets", "asset_id"),
    ("trade_ledger", "request_id", "trade_requests", "request_id"),
    ("market_news_assets", "news_id", "market_news", "news_id"),
]

# References to fixed lookup codes: (table, column, allowed codes).
CODE_REFERENCES = [
    ("users", "role_id", list(ROLE_NAMES)),
    ("trade_requests", "type_id", list(TYPE_NAMES)),
    ("trade_ledger", "type_id", list(TYPE_NAMES)),
    ("trade_requests", "status_id", list(STATUS_NAMES)),
]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan id values with the number of rows holding each. Nulls are not orphans."""
    out = []
    for table, col, parent, pcol in FOREIGN_KEYS:
        if table not in tables or parent not in tables:
            continue
        # Count references per value first: map-side partial aggregation
        # collapses a hot value before anything is shuffled or joined. The
        # parent's keys are looked up, so neither side is sorted.
        refs = (tables[table].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")))
        keys = tables[parent].select(F.col(pcol).alias("value"))
        out.append(refs.join(keys.hint("shuffle_hash"), "value", "left_anti")
                   .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                           F.col("value").cast("long"), "n_rows"))
    for table, col, codes in CODE_REFERENCES:
        if table not in tables:
            continue
        out.append(tables[table].where(F.col(col).isNotNull() & ~F.col(col).isin(codes))
                   .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                           F.col("value").cast("long"), "n_rows"))
    return reduce(DataFrame.unionByName, out)


def integrity_scan(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row, key and reference check as one violations table."""
    rows = check_rows(tables).select(
        F.lit("ROW_RULE").alias("check"), "table_name", "column_name",
        F.col("rule").alias("detail"), F.col("row_key").alias("value"),
        F.lit(1).cast("long").alias("n_rows"))
    keys = check_unique(tables).select(
        F.lit("UNIQUE").alias("check"), "table_name", F.col("key_name").alias("column_name"),
        F.lit("DUPLICATE_KEY").alias("detail"), F.col("key_value").alias("value"), "n_rows")
    refs = check_foreign_keys(tables).select(
        F.lit("FOREIGN_KEY").alias("check"), "table_name", "column_name",
        F.lit("ORPHAN").alias("detail"), F.col("value").cast("string").alias("value"), "n_rows")
    return rows.unionByName(keys).unionByName(refs)


def settlement_reconciliation(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Approved requests against the ledger trades that settled them."""
    links = (ledger.where(F.col("request_id").isNotNull())
             .dropDuplicates(["transaction_id"])
             .select("transaction_id", "request_id", F.col("portfolio_id").alias("l_pid"),
                     F.col("asset_id").alias("l_aid"), F.col("type_id").alias("l_type"),
                     F.col("quantity").alias("l_qty"), F.col("price_per_unit").alias("l_price")))
    req = requests.select("request_id", "status_id", "portfolio_id", "asset_id", "type_id",
                          "quantity", "requested_price")
    linked = links.join(req, "request_id", "left")
    none = F.lit(None).cast("long")
    missing = (req.where(F.col("status_id") == 2).join(links.select("request_id"), "request_id", "left_anti")
               .select(F.lit("MISSING_TRADE").alias("issue"), "request_id", none.alias("transaction_id")))
    unknown = (linked.where(F.col("status_id").isNull())
               .select(F.lit("UNKNOWN_REQUEST").alias("issue"), "request_id", "transaction_id"))
    unapproved = (linked.where(F.col("status_id").isNotNull() & (F.col("status_id") != 2))
                  .select(F.lit("UNAPPROVED_LINK").alias("issue"), "request_id", "transaction_id"))
    duplicate = (links.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
                 .select(F.lit("DUPLICATE_LINK").alias("issue"), "request_id", none.alias("transaction_id")))
    differs = ((F.col("l_pid") != F.col("portfolio_id")) | (F.col("l_aid") != F.col("asset_id"))
               | (F.col("l_type") != F.col("type_id")) | (F.col("l_qty") != F.col("quantity"))
               | (F.col("l_price") != F.col("requested_price")))
    mismatch = (linked.where(F.col("status_id").isNotNull() & differs)
                .select(F.lit("MISMATCH").alias("issue"), "request_id", "transaction_id"))
    return (missing.unionByName(unknown).unionByName(unapproved)
            .unionByName(duplicate).unionByName(mismatch))


def audit_reconciliation(audit_logs: DataFrame, requests: DataFrame, users: DataFrame) -> DataFrame:
    """Approved requests against the approvals in the audit trail, one row for each issue.

    An approval that no entry names (MISSING_ENTRY); entries for a request
    that is not approved or does not exist (NOT_APPROVED, UNKNOWN_REQUEST),
    by someone who is no administrator (NOT_ADMIN), or repeated for one
    request (DUPLICATE_ENTRY).
    """
    digits = F.regexp_extract(trim_edges("action"), r"(?i)^approved trade request #([0-9]{1,18})$", 1)
    entries = (audit_logs.select("log_id", "admin_id", F.when(digits != "", digits).cast("long").alias("request_id"))
               .where(F.col("request_id").isNotNull()))
    named = entries.groupBy("request_id").agg(F.count("*").alias("n"))
    no_entry = F.lit(None).cast("long").alias("log_id")

    def issue(name: str, rows: DataFrame, log_id: Column | str = "log_id") -> DataFrame:
        return rows.select(F.lit(name).alias("issue"), "request_id", log_id)

    approved = requests.where(F.col("status_id") == APPROVED).select("request_id")
    against = entries.join(requests.select("request_id", F.coalesce("status_id", F.lit(0)).alias("status")), "request_id", "left")
    # Few people write the trail, so those without the role are found first.
    admins = users.where(F.col("role_id") == ADMIN_ROLE).select(F.col("user_id").alias("admin_id"))
    others = entries.select("admin_id").distinct().join(admins, "admin_id", "left_anti").withColumnRenamed("admin_id", "_other")
    return reduce(DataFrame.unionByName, [
        issue("MISSING_ENTRY", approved.join(named, "request_id", "left_anti"), no_entry),
        issue("NOT_APPROVED", against.where(F.col("status") != APPROVED)),
        issue("UNKNOWN_REQUEST", against.where(F.col("status").isNull())),
        issue("DUPLICATE_ENTRY", named.where("n >= 2"), no_entry),
        issue("NOT_ADMIN", entries.join(others, F.col("admin_id").eqNullSafe(F.col("_other")), "left_semi"))])


AUDIT_RECONCILIATION_SQL = """
WITH e AS (SELECT log_id, admin_id, CAST(regexp_extract(lower(trim(action)), '^approved trade request #([0-9]{1,18})$', 1) AS BIGINT) AS request_id
           FROM audit_logs WHERE regexp_matches(lower(trim(action)), '^approved trade request #[0-9]{1,18}$'))
SELECT 'MISSING_ENTRY' AS issue, request_id, CAST(NULL AS BIGINT) AS log_id FROM trade_requests
WHERE status_id = 2 AND request_id NOT IN (SELECT request_id FROM e)
UNION ALL SELECT 'NOT_APPROVED', e.request_id, log_id FROM e JOIN trade_requests r ON r.request_id = e.request_id
WHERE r.status_id IS DISTINCT FROM 2
UNION ALL SELECT 'UNKNOWN_REQUEST', request_id, log_id FROM e
WHERE NOT EXISTS (SELECT 1 FROM trade_requests r WHERE r.request_id = e.request_id)
UNION ALL SELECT 'DUPLICATE_ENTRY', request_id, NULL FROM e GROUP BY request_id HAVING count(*) >= 2
UNION ALL SELECT 'NOT_ADMIN', request_id, log_id FROM e
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.admin_id AND u.role_id = 1)
"""


def look_up(rows: DataFrame, column: str, found: DataFrame) -> DataFrame:
    """``rows`` left-joined with ``found`` by ``column``.

    Most trades have no request, and a plain join would bring all rows with a
    null to one task. Here such a row goes where the hash of its values says.
    """
    spread = rows.withColumn("_spread", F.coalesce(column, F.xxhash64(*rows.columns)))
    return spread.join(found.withColumn("_spread", F.col(column)), ["_spread", column], "left").drop("_spread")


# Dependants of each parent table: (child table, child column, parent column, action).
# 'cascade' deletes the child rows; 'set_null' clears the reference.
DEPENDANTS = {
    "users": [("portfolios", "user_id", "user_id", "cascade"),
              ("trade_requests", "user_id", "user_id", "cascade"),
              ("audit_logs", "admin_id", "user_id", "cascade")],
    "portfolios": [("holdings", "portfolio_id", "portfolio_id", "cascade"),
                   ("trade_requests", "portfolio_id", "portfolio_id", "cascade"),
                   ("trade_ledger", "portfolio_id", "portfolio_id", "cascade")],
    "assets": [("holdings", "asset_id", "asset_id", "cascade"),
               ("trade_requests", "asset_id", "asset_id", "cascade"),
               ("trade_ledger", "asset_id", "asset_id", "cascade"),
               ("market_news_assets", "asset_id", "asset_id", "cascade")],
    "trade_requests": [("trade_ledger", "request_id", "request_id", "set_null")],
    "market_news": [("market_news_assets", "news_id", "news_id", "cascade")],
}

LOOKUP_TABLES = ["user_roles", "transaction_types", "request_statuses"]


class RefusedDelete(ValueError):
    """Deleting lookup codes is refused: rows still depend on them."""


# Parents in the order their deletes propagate: a table comes after every
# table whose deletes reach it.
PROPAGATION_ORDER = ["users", "portfolios", "assets", "trade_requests", "market_news"]


def _key_of(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def cascade_delete(tables: dict[str, DataFrame], table: str,
                   keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the ``table`` rows whose key is in ``keys`` and propagate.

    First the deleted keys of every parent table are gathered, parents
    before children; then each table is rewritten once with anti joins
    (cascades) and a left join (the ledger's request link set to null).
    Returns the new tables and, per table, rows before and after and the
    references set to null.
    """
    if table in LOOKUP_TABLES:
        raise RefusedDelete(f"{table} holds lookup codes; deleting them is refused")
    deleted: dict[str, DataFrame] = {table: keys.select(_key_of(table)).distinct()}
    for parent in PROPAGATION_ORDER:
        if parent not in deleted:
            continue
        for child, ccol, pcol, action in DEPENDANTS.get(parent, []):
            if action != "cascade" or child not in DEPENDANTS or child not in tables:
                continue
            gone = deleted[parent].select(F.col(pcol).alias(ccol))
            more = tables[child].join(gone, ccol, "left_semi").select(_key_of(child))
            deleted[child] = (deleted[child].unionByName(more).distinct()
                              if child in deleted else more.distinct())
    new: dict[str, DataFrame] = {}
    counts = []
    for name, df in tables.items():
        out = df
        nulled = F.lit(0)
        if name in deleted:
            out = out.join(deleted[name], _key_of(name), "left_anti")
        for parent, gone in deleted.items():
            for child, ccol, pcol, action in DEPENDANTS.get(parent, []):
                if child != name:
                    continue
                ids = gone.select(F.col(pcol).alias(ccol))
                if action == "cascade":
                    out = out.join(ids, ccol, "left_anti")
                else:
                    flagged = ids.withColumn("_hit", F.lit(True))
                    out = (look_up(out, ccol, flagged)
                           .withColumn("_nulled", F.coalesce("_hit", F.lit(False)))
                           .withColumn(ccol, F.when(F.col("_nulled"), F.lit(None).cast("long"))
                                       .otherwise(F.col(ccol)))
                           .drop("_hit"))
                    nulled = F.col("_nulled").cast("long")
        counts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("rows_before").alias("measure"), "n"))
        counts.append(out.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("rows_after").alias("measure"), "n"))
        counts.append(out.agg(F.sum(nulled).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("refs_nulled").alias("measure"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n")))
        new[name] = out.select(*df.columns)
    report = (reduce(DataFrame.unionByName, counts).groupBy("table_name")
              .pivot("measure", ["rows_before", "rows_after", "refs_nulled"]).agg(F.sum("n")))
    return new, report


def _fk_sql() -> str:
    parts = [f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(c.{c} AS BIGINT) AS value,
       COUNT(*) AS n_rows FROM {t} c
WHERE c.{c} IS NOT NULL AND c.{c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
GROUP BY c.{c}""" for t, c, p, pc in FOREIGN_KEYS]
    parts += [f"""SELECT '{t}', '{c}', CAST({c} AS BIGINT), COUNT(*) FROM {t}
WHERE {c} IS NOT NULL AND {c} NOT IN ({", ".join(str(x) for x in codes)}) GROUP BY {c}"""
              for t, c, codes in CODE_REFERENCES]
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    text_keys = {("users", "username"), ("users", "email"), ("assets", "symbol")}
    parts = []
    for t, cols in UNIQUE_KEYS:
        keys = [f"lower(strip_accents({c}))" if (t, c) in text_keys else c for c in cols]
        value = " || ':' || ".join(f"MIN(CAST({c} AS VARCHAR))" for c in cols)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(f"""SELECT '{t}' AS table_name, '{",".join(cols)}' AS key_name,
       {value} AS key_value, COUNT(*) AS n_rows
FROM {t} WHERE {nn} GROUP BY {", ".join(keys)} HAVING COUNT(*) >= 2""")
    return "\nUNION ALL\n".join(parts)


def _rows_sql() -> str:
    parts = []
    for t in ROW_RULE_TABLES:
        key = ("CAST(portfolio_id AS VARCHAR) || ':' || CAST(asset_id AS VARCHAR)"
               if t == "holdings" else f"CAST({SCHEMAS[t].fields[0].name} AS VARCHAR)")
        for c in not_null_columns(t):
            parts.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name, "
                         f"'NOT_NULL' AS rule FROM {t} WHERE {c} IS NULL")
        for c, cond in _RANGE_SQL.get(t, []):
            parts.append(f"SELECT '{t}', {key}, '{c}', 'RANGE' FROM {t} WHERE NOT ({cond})")
        for (tt, c), n in MAX_LENGTHS.items():
            if tt == t:
                parts.append(f"SELECT '{t}', {key}, '{c}', 'LENGTH' FROM {t} WHERE length({c}) > {n}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) v"


_RANGE_SQL = {
    "assets": [("current_price", "current_price >= 0")],
    "holdings": [("quantity", "quantity >= 0")],
    "trade_requests": [("quantity", "quantity > 0"), ("requested_price", "requested_price > 0"),
                       ("type_id", "type_id IN (1, 2)"), ("status_id", "status_id IN (1, 2, 3)")],
    "trade_ledger": [("quantity", "quantity > 0"), ("type_id", "type_id IN (1, 2)")],
    "users": [("role_id", "role_id IN (1, 2)")],
}

CHECK_FOREIGN_KEYS_SQL = _fk_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_ROWS_SQL = _rows_sql()

SETTLEMENT_RECONCILIATION_SQL = """
WITH links AS (SELECT DISTINCT * FROM trade_ledger WHERE request_id IS NOT NULL),
j AS (SELECT l.transaction_id, l.request_id, l.portfolio_id AS lp, l.asset_id AS la,
             l.type_id AS lt, l.quantity AS lq, l.price_per_unit AS lpr,
             r.status_id, r.portfolio_id, r.asset_id, r.type_id, r.quantity, r.requested_price
      FROM links l LEFT JOIN trade_requests r ON r.request_id = l.request_id)
SELECT 'MISSING_TRADE' AS issue, request_id, CAST(NULL AS BIGINT) AS transaction_id
FROM trade_requests WHERE status_id = 2 AND request_id NOT IN (SELECT request_id FROM links)
UNION ALL SELECT 'UNKNOWN_REQUEST', request_id, transaction_id FROM j WHERE status_id IS NULL
UNION ALL SELECT 'UNAPPROVED_LINK', request_id, transaction_id FROM j WHERE status_id <> 2
UNION ALL SELECT 'DUPLICATE_LINK', request_id, CAST(NULL AS BIGINT) FROM links
          GROUP BY request_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'MISMATCH', request_id, transaction_id FROM j
          WHERE status_id IS NOT NULL AND (lp <> portfolio_id OR la <> asset_id OR lt <> type_id
                OR lq <> quantity OR lpr <> requested_price)
"""
