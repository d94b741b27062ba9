"""The operators applied to the tables of a data folder.

Each job takes a session and a folder that holds one Parquet table per name
(``documents.parquet``, ``pages.parquet`` and so on) and works on the whole
table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import centroid_clustering, chat_perspectives, collocations, decontamination, line_quality, quality_outliers, sentencepiece_sampling, sharding, simhash, suffix_dedup, token_counts, toxicity, warc
from cartwright.workspace import new_workspace

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))
"""Shards of a training set."""

TOKEN_LIMIT = 2_048
"""Tokens that fit a training sample."""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard, for writing a training set in balanced pieces."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), "doc_id", SHARDS)


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training sample from each participant's point of view."""
    return chat_perspectives.rotate_perspectives(_table(spark, data_dir, "conversations"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sample."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, by a lexicon learned from four fifths of the labels."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = toxicity.learn_lexicon(documents, labels.where(~held_out))
    scores = toxicity.score_toxicity(documents, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    return quality_outliers.judge_quality(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then list the archives' records. Stored payloads are measured anew."""
    warc.register(spark)
    folder = new_workspace(spark, "warc")
    warc.archive_pages(_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    stored = F.col("payload").isNotNull()

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, warc.payload_digest(F.col("payload"))).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier ones have."""
    cut = suffix_dedup.remove_earlier_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it survived."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def sampled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, with its length."""
    return encode_documents(_table(spark, data_dir, "documents"))


def encode_documents(documents: DataFrame) -> DataFrame:
    """Training tokens of documents by the installed SentencePiece vocabulary."""
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return sentencepiece_sampling.encode_sampled(documents, model).withColumn("n_tokens", F.size("tokens"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding vector, how far it lies from the centroid, and how tight its cluster and all are."""
    found = centroid_clustering.cluster_vectors(_table(spark, data_dir, "embeddings"), k=8, width=64, rounds=10, seed=3)
    hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids.tolist())]
    spread = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia")).first()[0]
    clusters = spread.join(spark.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster")
    return found.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in every language of the documents."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of good text in every document, by a model of its lines that is fitted on three quarters of the labels."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    field = line_quality.learn_field(documents, labels.where(~held_out))
    scores = line_quality.score_quality(documents, field)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
