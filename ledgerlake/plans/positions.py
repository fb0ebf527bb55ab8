"""Position jobs: replay the ledger, report trade outcomes, upsert snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import positions as P
from ledgerlake.sources.tables import read_table


def replay_holdings(spark: SparkSession, root: str) -> DataFrame:
    return P.replay_holdings(read_table(spark, root, "trade_ledger"))


def trade_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return P.trade_outcomes(read_table(spark, root, "trade_ledger"))


def realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Realised profit of every position that the ledger reduced or closed."""
    return P.realized_pnl(read_table(spark, root, "holdings"), read_table(spark, root, "trade_ledger"))
