"""From raw documents to sampled token pieces, in five stages.

Each stage works on all that the one before kept. Its result is stored as a
table in the session's shared folder, so a lost executor never sets the run
back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifecyclekit.llm import decontamination, exact_dedup, language_id, piece_sampling, shingle_join
from lifecyclekit.llm.queries import piece_model
from lifecyclekit.sources.storage import store_in_shared_dir


def in_a_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told, by a model learned from their labels."""
    return language_id.drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of all that differ in white space alone."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group linked by 80 % common five-word shingles."""
    return shingle_join.keep_one_of_each(docs, size=5, percent=80)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document into pieces."""
    return piece_sampling.encode(docs, piece_model())


STAGES = [
    ("language", in_a_known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_in_shared_dir(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
