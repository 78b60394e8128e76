"""The corpus operators as jobs over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (clustering, decontamination, html, language_id, language_model, manifest, mixing, passages, quality, search,
                         sharding, simhash, toxicity)
from marquee.llm.common import remainder
from marquee.sources.tables import read_table

SHARDS = 40


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; one document in five is held out from training."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    scores = quality.score_quality(documents, labels, remainder("doc_id", 5) != 0)
    return scores.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that repeat, and a digest of the rest."""
    kept = passages.remove_repeats(read_table(spark, tables, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document; one document in ten is held out from training."""
    scores = language_model.score_texts(read_table(spark, tables, "documents"), remainder("doc_id", 10) != 0)
    return scores.select("doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return search.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and place of every document, and the shard it would have if there were one more."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.shard_records(records, "doc_id", [1.0] * SHARDS)
    return placed.withColumn("grown_shard", sharding.rendezvous("doc_id", [1.0] * (SHARDS + 1)))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes from every document, in training order."""
    mix = mixing.mix_sources(read_table(spark, tables, "documents"), weights=(3, 1, 2), total=1.5, most=2)
    return mix.orderBy(F.get("positions", F.lit(0)), "row_key").select(
        "doc_id", "size", "source_size", "target", "taken", "positions")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    texts = html.extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    leaks = decontamination.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), length=10)
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document with its nearest examples; one document in three is held out from training."""
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    scores = toxicity.score_toxicity(documents, labels, remainder("doc_id", 3) != 1)
    return scores.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; one document in three is held out from training."""
    found = language_id.identify(read_table(spark, tables, "documents"), remainder("doc_id", 3) != 1)
    return found.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen clusters of the vectors after three rounds, and how far each vector lies from its centroid."""
    start = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = clustering.cluster_vectors(read_table(spark, tables, "embeddings"), start, clusters=16, rounds=3, dimensions=64, scale=64)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Digests and proofs of all documents by language; a third is read back in lower case to show that the proof fails."""
    lowered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", manifest.UPPER, manifest.LOWER)).otherwise(F.col("text"))
    digests = manifest.dataset_manifest(read_table(spark, tables, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                                        key="doc_id", group="lang", changed={"text": lowered})
    return digests.select("doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("refolded").alias("folded_root"),
                          (F.col("refolded") == F.col("root")).alias("verified"))
