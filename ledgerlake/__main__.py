"""Run a batch job by name over a folder of tables and write its result.

    python -m ledgerlake JOB ROOT OUT [--master local[8]] [--partitions N]
    python -m ledgerlake --list

ROOT holds one Parquet file per table (``trade_ledger.parquet``, ...); the
result is written to OUT as Parquet, which must not exist yet. Jobs that
also write snapshots or quarantines put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import dump_migration, maintenance, pages, positions, reports, snapshots
from ledgerlake.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def batch_jobs() -> dict[str, Job]:
    """Every batch job of ``(spark, root)``, by the name it is scheduled under."""
    jobs: dict[str, Job] = {
        "replay_holdings": positions.replay_holdings,
        "trade_outcomes": positions.trade_outcomes,
        "user_dashboard": pages.user_dashboard_job,
        "admin_intel": pages.admin_intel_job,
        "compliance_alerts": pages.compliance_alerts_job,
        "adhoc_sql": pages.adhoc_sql_job,
        "cascade_delete": maintenance.purge_orphan_portfolios,
        "update_where": maintenance.normalize_asset_types,
        "delete_where": maintenance.delete_invalid_trades,
        "read_sql_dump": maintenance.read_legacy_dump,
        "export_sql_dump": maintenance.export_news_dump,
    }
    for module, names in [
        (reports, ["holding_metrics", "portfolio_cost_basis", "portfolio_market_value",
                   "stale_portfolio_values", "user_pnl", "user_performance",
                   "portfolio_value_stats", "allocation_by_type", "top_holdings",
                   "asset_popularity", "concentration_risk", "portfolio_rankings", "leaderboard",
                   "high_value_trades", "top_assets_by_volume", "daily_volume",
                   "stagnant_portfolios", "ledger_detail", "ledger_page", "page_counts",
                   "pending_requests", "recent_requests", "recent_transactions", "user_profiles",
                   "users_page", "users_by_role", "newest_users", "newest_user_portfolios",
                   "news_with_symbols", "latest_news", "recent_audit", "asset_listing",
                   "above_mean_assets", "asset_universe", "table_row_counts", "price_shock",
                   "oracle_repricing", "asset_price_bars", "news_trade_impact", "portfolio_value_history",
                   "wash_trades", "value_at_risk"]),
        (snapshots, ["apply_trades", "end_of_day_positions", "incremental_position_update",
                     "chunked_ledger_replay", "append_ledger", "load_tables"]),
        (maintenance, ["check_rows", "check_unique", "check_foreign_keys", "integrity_scan", "constrained_load",
                       "settlement_reconciliation", "audit_reconciliation", "close_trading_day", "assign_ids", "submit_requests",
                       "settle_requests", "ensure_default_portfolios", "migrate_users",
                       "migrate_holdings", "migrate_requests", "migrate_transactions",
                       "migrate_news", "approx_asset_traders",
                       "approx_active_portfolios_by_day", "notional_quantiles"]),
        (dump_migration, ["migrate_legacy_dump", "migration_reconciliation", "migration_references"]),
    ]:
        jobs.update({name: getattr(module, name) for name in names})
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master")
    parser.add_argument("--partitions", type=int)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.root and args.out) or args.job not in jobs:
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    jobs[args.job](spark, args.root).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
