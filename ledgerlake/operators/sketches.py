"""Approximate distinct counts and quantiles over the ledger.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches merge partially on every partition, so a
hot asset or a busy day costs one small sketch per partition, not a shuffle
of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import notional
from ledgerlake.functions.text import ci_ai
from ledgerlake.sources.tables import distinct_ledger

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_asset_traders(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct portfolios trading each asset."""
    return (ledger.groupBy("asset_id")
            .agg(F.approx_count_distinct("portfolio_id", rsd).cast("double").alias("traders")))


def approx_active_portfolios_by_day(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct portfolios trading on each calendar day."""
    return (ledger.where(F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("day"))
            .agg(F.approx_count_distinct("portfolio_id", rsd).cast("double").alias("portfolios")))


def notional_quantiles(ledger: DataFrame, assets: DataFrame,
                       accuracy: int = QUANTILE_ACCURACY, distinct: bool = False) -> DataFrame:
    """Approximate median and 99th percentile of trade notional per asset type.

    Types compare ignoring case and accents; the reported spelling is the
    group's smallest by code point. Returned values are notionals of the data.
    Spellings are compared among the assets: groups of trades under such a
    comparison would have to be sorted.
    """
    spellings = (assets.select("asset_type").distinct().groupBy(ci_ai("asset_type").alias("_type"))
                 .agg(F.min("asset_type").alias("_group"), F.collect_set("asset_type").alias("_spellings"))
                 .select("_group", F.explode("_spellings").alias("asset_type")))
    types = assets.select("asset_id", "asset_type").join(spellings, "asset_type", "left")
    trades = distinct_ledger(ledger.select("transaction_id", "asset_id",
                                           notional().alias("notional")), distinct)
    q = F.percentile_approx("notional", [0.5, 0.99], accuracy)
    return (trades.join(types, "asset_id").groupBy("_group")
            .agg(F.min("asset_type").alias("asset_type"), q.alias("_q"))
            .select("asset_type", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p99")))
