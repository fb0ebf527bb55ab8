"""From raw documents to shuffled training shards, in five stages.

Every stage takes what its predecessor kept, written as Parquet in between,
so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import drop_contaminated
from ledgerlake.llm.jobs import MIXTURE, read
from ledgerlake.llm.mixing import labelled_domains, mix_documents
from ledgerlake.llm.near_duplicates import drop_near_duplicates
from ledgerlake.llm.quality_classifier import classify_quality
from ledgerlake.llm.sharding import shard
from ledgerlake.session import new_work_dir

SHARDS = 40


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return classify_quality(docs, read(spark, root, "labels")).where("predicted = 1").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return drop_contaminated(docs, read(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents chosen so that domains come near their target shares of tokens."""
    return mix_documents(docs, labelled_domains(read(spark, root, "labels")), MIXTURE)


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents in random order, with their shard and slot."""
    return shard(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of `root`; the result is read from its files."""
    docs = read(spark, root, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
