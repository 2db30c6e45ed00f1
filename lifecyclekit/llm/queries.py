"""Jobs over whole tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecyclekit.llm import (
    chat_perspectives,
    decontamination,
    exact_dedup,
    language_id,
    piece_sampling,
    repeated_text,
    sharding,
    shingle_join,
    url_rules,
    warc,
)
from lifecyclekit.llm.phrases import mine_phrases
from lifecyclekit.sources.storage import new_folder, shared_dir

SHARDS = [f"shard-{i:03d}" for i in range(128)]
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text, and how many they are."""
    return exact_dedup.find_copies(_table(spark, tables_dir, "documents"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training text from the view of each of its speakers."""
    return chat_perspectives.rotate_perspectives(_table(spark, tables_dir, "conversations"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id")
    return sharding.place_rows(docs, "doc_id", SHARDS)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to WARC archives in the shared folder and returns what they hold."""
    folder = new_folder(shared_dir(spark), "page-archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payloads=False).drop("payload")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    A quarter, chosen by the checksum of the id, is held out of the learning
    so that the predictions can be judged on it.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2)
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of it that was found."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document, and whether it decodes to the text.

    The vocabulary is ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    return piece_sampling.encode(_table(spark, tables_dir, "documents"), piece_model())


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that links of at least 85 % common four-word shingles connect."""
    return shingle_join.find_components(_table(spark, tables_dir, "documents"), size=4, percent=85)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stand earlier."""
    return repeated_text.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of up to three words in each language that hold together most."""
    return mine_phrases(_table(spark, tables_dir, "documents"))
