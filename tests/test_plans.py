"""Physical plan shape: pushed-down filters, pruned scans, no Python row UDFs,
no Cartesian products, and top-k cut before the shuffle."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from ledgerlake.operators import integrity
from ledgerlake.plans import maintenance, pages, reports, snapshots
from ledgerlake.schemas import ALL_TABLES
from ledgerlake.sources.tables import read_table, read_tables, table_path

BATCH_JOBS = [reports.holding_metrics, reports.concentration_risk, reports.portfolio_rankings,
              reports.high_value_trades, reports.top_assets_by_volume, reports.daily_volume,
              reports.stagnant_portfolios, reports.ledger_page, reports.recent_transactions,
              reports.top_holdings, reports.news_with_symbols, reports.user_performance,
              pages.compliance_alerts_job]


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_row_udfs_or_cartesian_products(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_date_filter_reaches_the_scan(spark, small):
    plan = plan_of(reports.stagnant_portfolios(spark, small))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThan(transaction_date" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(reports.daily_volume(spark, small))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "portfolio_id" not in scan and "request_id" not in scan


def test_per_user_top_k_is_cut_before_the_shuffle(spark, small):
    for job in (reports.top_holdings, reports.recent_transactions):
        assert "WindowGroupLimit" in plan_of(job(spark, small))


def test_a_ledger_store_needs_no_deduplication_shuffle(spark, small):
    from ledgerlake.operators import reports as R
    from ledgerlake.plans.snapshots import append_to_store
    from ledgerlake.session import new_work_dir
    from ledgerlake.sources.tables import read_ledger_store, read_table

    store = new_work_dir(spark, "test_store")
    append_to_store(spark, read_table(spark, small, "trade_ledger"), store)
    stored = read_ledger_store(spark, store)
    raw_plan = plan_of(R.daily_volume(read_table(spark, small, "trade_ledger")))
    store_plan = plan_of(R.daily_volume(stored, distinct=True))
    assert "hashpartitioning(transaction_id" in raw_plan
    assert "hashpartitioning(transaction_id" not in store_plan
    raw = sorted(tuple(r) for r in R.daily_volume(read_table(spark, small, "trade_ledger")).collect())
    assert sorted(tuple(r) for r in R.daily_volume(stored, distinct=True).collect()) == raw


def test_command_line_lists_and_runs_jobs(spark, small, capsys):
    from ledgerlake.__main__ import batch_jobs, main
    from ledgerlake.session import new_work_dir

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "replay_holdings" in listed and len(listed) == len(batch_jobs())
    out = new_work_dir(spark, "test_cli")
    assert main(["users_by_role", small, out]) == 0
    assert spark.read.parquet(out).count() == 2


def test_appending_the_same_batch_twice_stores_each_transaction_once(spark, odd):
    from pyspark.sql import functions as F

    from ledgerlake.plans.snapshots import append_to_store
    from ledgerlake.session import new_work_dir
    from ledgerlake.sources.tables import read_ledger_store, read_table

    ledger = read_table(spark, odd, "trade_ledger")
    store = new_work_dir(spark, "test_append")
    append_to_store(spark, ledger, store)
    first = read_ledger_store(spark, store).count()
    append_to_store(spark, ledger, store)
    stored = read_ledger_store(spark, store)
    assert stored.count() == first == ledger.select("transaction_id").distinct().count()
    assert stored.where(F.col("month").isNull()).count() == \
        ledger.where(F.col("transaction_date").isNull()).select("transaction_id").distinct().count()


def test_page_sections_reuse_shared_exchanges(spark, small):
    df = pages.admin_intel_job(spark, small)
    df.collect()
    plan = plan_of(df)   # the executed plan, after adaptive re-planning
    assert "ReusedExchange" in plan
    assert "hashpartitioning(transaction_id" not in plan   # repeated trades are already gone


def test_the_integrity_scan_holds_every_finding(spark, odd):
    from ledgerlake.plans import maintenance as jobs

    found = {row.check: row["count"] for row in jobs.integrity_scan(spark, odd).groupBy("check").count().collect()}
    assert found == {"ROW_RULE": jobs.check_rows(spark, odd).count(), "UNIQUE": jobs.check_unique(spark, odd).count(),
                     "FOREIGN_KEY": jobs.check_foreign_keys(spark, odd).count()}


def test_writes_never_replace_earlier_output(spark, small):
    from datetime import datetime

    from ledgerlake.plans.snapshots import end_of_day, read_snapshot
    from ledgerlake.session import new_work_dir
    from ledgerlake.sources.tables import read_table

    store = new_work_dir(spark, "test_eod")
    t = {n: read_table(spark, small, n) for n in ("trade_ledger", "assets", "portfolios")}
    day = datetime(2026, 1, 1)
    end_of_day(spark, t["trade_ledger"], t["assets"], t["portfolios"], store, day)
    end_of_day(spark, t["trade_ledger"].where("transaction_id < 0"), t["assets"],
               t["portfolios"], store, day)
    latest = read_snapshot(spark, store, day, "holdings")
    assert latest.count() == 0                            # the rerun's (empty) snapshot is current
    # The first run's snapshot is still there, next to the rerun's.
    assert spark.read.parquet(f"{store}/as_of=2026-01-01/run=*/holdings").count() > 0


def test_command_line_refuses_an_existing_output(spark, small):
    from pyspark.errors import AnalysisException

    from ledgerlake.__main__ import main
    from ledgerlake.session import new_work_dir

    out = new_work_dir(spark, "test_cli_twice")
    assert main(["users_by_role", small, out]) == 0
    try:
        main(["users_by_role", small, out])
    except AnalysisException:
        assert spark.read.parquet(out).count() == 2   # the first result is untouched
        return
    raise AssertionError("an existing output was written over")


def test_load_reports_refused_tables(spark, small, tmp_path):
    for name in ALL_TABLES:
        table = spark.read.parquet(table_path(small, name)).limit(5)
        (table.withColumnRenamed("symbol", "ticker") if name == "assets" else table).write.parquet(f"{tmp_path}/in/{name}.parquet")
    report = {r.table_name: r for r in snapshots.load_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert set(report) == set(ALL_TABLES) and report["assets"].rows_read is None and report["users"].rows_read == 5
    refused = spark.read.parquet(f"{tmp_path}/out/quarantine/assets").collect()
    assert len(refused) == 1 and refused[0].reason.startswith("SCHEMA:")


def test_store_has_few_files_for_each_month(spark, small, tmp_path):
    ledger = read_table(spark, small, "trade_ledger").repartition(32)
    snapshots.append_to_store(spark, ledger, f"{tmp_path}/store")
    for month in (tmp_path / "store").glob("month=*"):
        assert len(list(month.glob("*.parquet"))) <= 2


def test_ids_are_checked_without_sorting_them(spark, small):
    tables = read_tables(spark, small, ["trade_ledger", "trade_requests"])
    assert "SortAggregate" not in plan_of(integrity.check_unique(tables))
    references = plan_of(integrity.check_foreign_keys(tables))
    assert "ShuffledHashJoin" in references and "SortMergeJoin" not in references


def test_quantiles_do_not_sort_the_trades(spark, small):
    steps = plan_of(maintenance.notional_quantiles(spark, small)).split("\n\n")
    sketches = [step for step in steps if "percentile_approx(" in step and "Functions" in step]
    assert sketches and all("ObjectHashAggregate" in step for step in sketches)


def test_month_end_positions_look_up_their_prices(spark, small):
    assert "ShuffledHashJoin" in plan_of(reports.portfolio_value_history(spark, small))
