"""Integrity, workflow and migration jobs over a folder of tables.

Jobs that produce tables write them under a fresh folder of the shared
work root (``spark.checkpoint.dir``), never over existing files, and return
their report frame; the
written outputs are read back from storage, so each step's lineage is cut
and a lost executor recomputes from files, not from the start.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import integrity as I
from ledgerlake.operators import migration as M
from ledgerlake.operators import sketches as S
from ledgerlake.operators import workflow as W
from ledgerlake.operators.loading import judge_rows
from ledgerlake.operators.positions import apply_trades
from ledgerlake.operators.valuation import portfolio_market_value
from ledgerlake.schemas import CORE_TABLES, PENDING
from ledgerlake.session import new_work_dir
from ledgerlake.sources.sqldump import read_sql_dump, write_sql_dump
from ledgerlake.sources.tables import read_table, read_tables
from ledgerlake.sources.writes import write_parquet_all

AS_OF = datetime(2026, 1, 1)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write a frame as Parquet and return it read back from storage."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


# Integrity ---------------------------------------------------------------

def check_rows(spark: SparkSession, root: str) -> DataFrame:
    return I.check_rows(read_tables(spark, root, I.ROW_RULE_TABLES))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return I.check_unique(read_tables(spark, root, CORE_TABLES))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.check_foreign_keys(read_tables(spark, root, CORE_TABLES))


def integrity_scan(spark: SparkSession, root: str) -> DataFrame:
    """All checks over all tables, written as one violations table."""
    out = new_work_dir(spark, "integrity_scan")
    return write_and_read(spark, I.integrity_scan(read_tables(spark, root, CORE_TABLES)),
                          f"{out}/violations")


def load_constrained(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Load tables in order, each against those loaded before it; report the refused rows.

    Writes the loaded rows of every table under `out`/tables and the refused
    ones, with table and reason, under `out`/quarantine.
    """
    loaded, refused = {}, []
    for name, rows in tables.items():
        judged = judge_rows(name, rows, loaded)
        loaded[name] = write_and_read(
            spark, judged.where("n_loaded > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "n_loaded"))).select(*rows.columns),
            f"{out}/tables/{name}")
        refused.append(judged.where("n_refused > 0").select(
            F.lit(name).alias("table_name"), I.row_key(name).alias("row_key"), "reason", F.col("n_refused").alias("n_rows"),
            F.to_json(F.struct(*rows.columns)).alias("row")))
    quarantine = write_and_read(spark, reduce(DataFrame.unionByName, refused), f"{out}/quarantine")
    return quarantine.groupBy("table_name", "row_key").agg(F.min("reason").alias("reason"), F.sum("n_rows").alias("n_rows"))


def constrained_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all tables with constraints on; refused rows take their dependants with them."""
    return load_constrained(spark, read_tables(spark, root, CORE_TABLES), new_work_dir(spark, "constrained_load"))


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return I.settlement_reconciliation(read_table(spark, root, "trade_requests"),
                                       read_table(spark, root, "trade_ledger"))


def audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["audit_logs", "trade_requests", "users"])
    return I.audit_reconciliation(t["audit_logs"], t["trade_requests"], t["users"])


def purge_orphan_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Delete portfolios whose owner does not exist, cascading to their rows.

    Holdings, requests and ledger trades of those portfolios go with them;
    ledger links to deleted requests are set to null. Returns per-table
    counts and writes the new tables.
    """
    tables = read_tables(spark, root, CORE_TABLES)
    orphans = tables["portfolios"].join(tables["users"].select("user_id"), "user_id", "left_anti")
    new, report = I.cascade_delete(tables, "portfolios", orphans.select("portfolio_id"))
    out = new_work_dir(spark, "cascade_delete")
    write_parquet_all({f"{out}/{name}": df for name, df in new.items()})
    return report


# Workflow ----------------------------------------------------------------

def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return W.assign_ids(read_table(spark, root, "order_tickets"), "seq",
                        read_table(spark, root, "trade_requests"), "request_id")


def submit_requests(spark: SparkSession, root: str) -> DataFrame:
    """Classify order tickets; append accepted ones as PENDING requests."""
    tickets = read_table(spark, root, "order_tickets")
    requests = read_table(spark, root, "trade_requests")
    out = new_work_dir(spark, "submit_requests")
    outcomes = write_and_read(
        spark, W.submit_requests(tickets, read_table(spark, root, "assets"),
                                 read_table(spark, root, "portfolios"),
                                 read_table(spark, root, "users")), f"{out}/outcomes")
    requests.unionByName(W.new_requests(outcomes, requests)).write.parquet(f"{out}/trade_requests")
    outcomes.where(F.col("outcome") != W.ACCEPTED).write.parquet(f"{out}/quarantine")
    return outcomes.select("seq", "outcome", "type_id", "quantity", "requested_price")


def settle_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply administrator decisions; write requests, ledger, audit log and refusals."""
    t = read_tables(spark, root, ["request_decisions", "trade_requests", "users", "holdings",
                                  "trade_ledger", "audit_logs"])
    out = new_work_dir(spark, "settle_requests")
    outcomes = write_and_read(
        spark, W.settle_requests(t["request_decisions"], t["trade_requests"], t["users"],
                                 t["holdings"], t["trade_ledger"]), f"{out}/outcomes")
    tables = W.settlement_outputs(outcomes, t["request_decisions"], t["trade_requests"],
                                  t["trade_ledger"], t["audit_logs"])
    write_parquet_all({f"{out}/{name}": df for name, df in tables.items()})
    return outcomes


def close_trading_day(spark: SparkSession, root: str) -> DataFrame:
    """Settle decisions, update positions, revalue portfolios and queue new tickets.

    Writes the tables as they stand at the end of the day, and refused
    decisions and tickets beside them. Returns one row for each portfolio.
    """
    t = read_tables(spark, root, ["request_decisions", "trade_requests", "order_tickets", "trade_ledger",
                                  "holdings", "portfolios", "assets", "users", "audit_logs"])
    out = new_work_dir(spark, "close_trading_day")
    before = write_and_read(spark, apply_trades(t["holdings"], t["trade_ledger"]), f"{out}/holdings_before")
    outcomes = write_and_read(spark, W.settle_requests(
        t["request_decisions"], t["trade_requests"], t["users"], t["holdings"], t["trade_ledger"], before), f"{out}/outcomes")
    tickets = write_and_read(spark, W.submit_requests(t["order_tickets"], t["assets"], t["portfolios"], t["users"]),
                             f"{out}/tickets")
    settled = W.settlement_outputs(outcomes, t["request_decisions"], t["trade_requests"], t["trade_ledger"], t["audit_logs"])
    settled["trade_requests"] = settled["trade_requests"].unionByName(W.new_requests(tickets, t["trade_requests"]))
    settled["refused_tickets"] = tickets.where(F.col("outcome") != W.ACCEPTED)
    write_parquet_all({f"{out}/{name}": df for name, df in settled.items()})
    holdings = write_and_read(spark, apply_trades(before, spark.read.parquet(f"{out}/new_trades")), f"{out}/holdings")
    values = write_and_read(spark, portfolio_market_value(t["portfolios"], holdings, t["assets"]), f"{out}/portfolio_values")

    done = outcomes.join(t["trade_requests"].select("request_id", "portfolio_id"), "request_id").groupBy("portfolio_id").agg(
        F.count_if(F.col("outcome") == W.APPROVED_OUTCOME).alias("n_approved"),
        F.count_if(F.col("outcome") == W.REJECTED_OUTCOME).alias("n_rejected"))
    waiting = (spark.read.parquet(f"{out}/trade_requests").where(F.col("status_id") == PENDING)
               .groupBy("portfolio_id").agg(F.count("*").alias("n_pending")))
    held = holdings.groupBy("portfolio_id").agg(F.count("*").alias("n_positions"))
    day = values.select("portfolio_id", "total_value")
    for counted in (done, waiting, held):
        day = day.join(counted, "portfolio_id", "left")
    counts = ["n_approved", "n_rejected", "n_pending", "n_positions"]
    return day.select("portfolio_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts), "total_value")


def ensure_default_portfolios(spark: SparkSession, root: str) -> DataFrame:
    users, portfolios = read_table(spark, root, "users"), read_table(spark, root, "portfolios")
    added = W.ensure_default_portfolios(users, portfolios)
    out = new_work_dir(spark, "ensure_default_portfolios")
    added = write_and_read(spark, added, f"{out}/added")
    portfolios.unionByName(added.select(*portfolios.columns)).write.parquet(f"{out}/portfolios")
    return added


def normalize_asset_types(spark: SparkSession, root: str) -> DataFrame:
    """Bulk correction: strip edge spaces from asset types; report rows changed."""
    assets = read_table(spark, root, "assets")
    cond = F.col("asset_type") != F.trim(F.col("asset_type"))
    new, affected = W.update_where(assets, cond, {"asset_type": F.trim(F.col("asset_type"))})
    new.write.parquet(f"{new_work_dir(spark, 'update_where')}/assets")
    return affected.select(F.lit("assets").alias("table_name"), "affected")


def delete_invalid_trades(spark: SparkSession, root: str) -> DataFrame:
    """Delete ledger rows with a non-positive quantity; report rows deleted."""
    ledger = read_table(spark, root, "trade_ledger")
    new, affected = W.delete_where(ledger, F.col("quantity") <= 0)
    new.write.parquet(f"{new_work_dir(spark, 'delete_where')}/trade_ledger")
    return affected.select(F.lit("trade_ledger").alias("table_name"), "affected")


# Dump reading, writing and migration ---------------------------------------

def _tuples(spark: SparkSession, root: str) -> DataFrame:
    return read_sql_dump(read_table(spark, root, "legacy_dump"))[0]


def read_legacy_dump(spark: SparkSession, root: str) -> DataFrame:
    """Parse the dump; rejected lines are written to quarantine with line_no."""
    tuples, rejects = read_sql_dump(read_table(spark, root, "legacy_dump"))
    rejects.write.parquet(f"{new_work_dir(spark, 'read_sql_dump')}/rejected_lines")
    return tuples


def export_news_dump(spark: SparkSession, root: str) -> DataFrame:
    """market_news as INSERT lines, written as text files."""
    lines = write_sql_dump(read_table(spark, root, "market_news"), "market_news")
    out = new_work_dir(spark, "export_sql_dump")
    lines.write.text(f"{out}/market_news_sql")
    return spark.read.text(f"{out}/market_news_sql").withColumnRenamed("value", "line")


def migrate_users(spark: SparkSession, root: str) -> DataFrame:
    return M.migrate_users(_tuples(spark, root))[0]


def migrate_holdings(spark: SparkSession, root: str) -> DataFrame:
    return M.migrate_holdings(_tuples(spark, root))[0]


def migrate_requests(spark: SparkSession, root: str) -> DataFrame:
    return M.migrate_requests(_tuples(spark, root))[0]


def migrate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return M.migrate_transactions(_tuples(spark, root))[0]


def migrate_news(spark: SparkSession, root: str) -> DataFrame:
    """Links from legacy news; stories and unknown symbols are written beside."""
    out = M.migrate_news(_tuples(spark, root), read_table(spark, root, "assets"))
    folder = new_work_dir(spark, "migrate_news")
    out["market_news"].write.parquet(f"{folder}/market_news")
    out["unknown_symbols"].write.parquet(f"{folder}/unknown_symbols")
    return out["market_news_assets"]


# Sketches ----------------------------------------------------------------

def approx_asset_traders(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_asset_traders(read_table(spark, root, "trade_ledger"))


def approx_active_portfolios_by_day(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_active_portfolios_by_day(read_table(spark, root, "trade_ledger"))


def notional_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.notional_quantiles(read_table(spark, root, "trade_ledger"),
                                read_table(spark, root, "assets"))
