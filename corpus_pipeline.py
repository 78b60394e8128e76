"""From raw documents to sharded training data: filter, drop near duplicates, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, with ``docs`` the documents that the
stage before it kept, and returns the documents to go on with. ``sf_dir`` is
the folder of the other tables. Stages accept empty tables, null texts,
repeated rows and further columns, which pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, mixing, quality, sharding, simhash
from marquee.llm.common import row_key
from marquee.llm.queries import SHARDS
from marquee.session import work_path
from marquee.sources.tables import read_table


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents whose ``row_key`` is among ``decisions``; rows that repeat stay or go together."""
    chosen = decisions.select(F.col("row_key").alias("_chosen"))
    return docs.join(chosen, row_key("doc_id", "text") == F.col("_chosen"), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, rejects."""
    scores = quality.score_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return _keep(docs, scores.where(F.col("score") >= 0.3))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the least id, and one row of it if it repeats."""
    groups = simhash.near_duplicates(docs, shingle=3, distance=2)
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    chosen = groups.groupBy("component_id").agg(F.min(first)["row_key"].alias("_key"))
    # Repeated rows go first: each task drops its own before texts are shuffled, so no key gathers many of them.
    once = docs.withColumn("_key", row_key("doc_id", "text")).dropDuplicates(["_key"])
    return once.join(chosen, "_key", "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"), length=10)
    return _keep(docs, leaks.where("n_hit = 0"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, and sort them into training order."""
    return mixing.arrange(docs, mixing.mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and its place there."""
    return sharding.shard_records(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; each stage's result is written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_path(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
