"""From raw documents to training tokens.

Each stage takes the documents that the one before kept, and its result is
stored before the next begins, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import jobs
from cartwright.llm.decontamination import contained_items
from cartwright.llm.quality_outliers import judge_quality
from cartwright.llm.simhash import near_duplicate_groups
from cartwright.llm.suffix_dedup import without_earlier_passages
from cartwright.workspace import new_workspace


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the quality rules. Rows that share an id stay if one of them does."""
    good = judge_quality(docs).where("kept").select(F.col("doc_id").alias("good"))
    return docs.join(good, docs["doc_id"].eqNullSafe(good["good"]), "left_semi")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates. Rows that share an id are one document."""
    firsts = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    firsts = firsts.groupBy(F.col("doc_id").alias("first")).agg(F.count("*").alias("rows"))
    once, repeated = firsts.where("rows = 1"), firsts.where("rows > 1")
    return docs.join(once, docs["doc_id"].eqNullSafe(once["first"]), "left_semi").union(
        docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["first"]), "left_semi").dropDuplicates(["doc_id"])
    )


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages that earlier ones have, with their new length; those left without words go."""
    return without_earlier_passages(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(F.col("doc_id").alias("leaking"))
    return docs.join(leaks, docs["doc_id"] == leaks["leaking"], "left_anti")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' training tokens."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; what each returns is stored in the shared folder."""
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
