"""Training-data jobs over a folder of tables, with production settings.

Each takes (spark, folder) and reads `documents` (doc_id, text, ...), and some `benchmark`
(item_id, text).  The byte-level vocabulary comes from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloquy.llm import (
    bpe, decontamination, licenses, lines, near_duplicates, packing, passages, quality, resampling, sharding, suffixes,
    token_files,
)

SHARDS = [f"shard-{i:03}" for i in range(256)]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words of a benchmark item, and the items."""
    return decontamination.contamination_report(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_documents(spark, folder), bpe.read_vocabulary())


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat an earlier line but for a fifth of the words."""
    return lines.remove_repeated_lines(_documents(spark, folder))


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in a token file written for all of them."""
    return token_files.token_file_digests(_documents(spark, folder), bpe.read_vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality.judge_quality(_documents(spark, folder))


def recurring_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words outside passages of 35 words that recur anywhere."""
    return passages.remove_recurring_passages(_documents(spark, folder)).drop("kept_text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of each document, out of 256."""
    return sharding.place_documents(_documents(spark, folder), SHARDS)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and rights notices in each document."""
    return licenses.scan_licenses(_documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's bytes outside strings of 50 bytes that an earlier document holds."""
    return suffixes.remove_repeated_bytes(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048."""
    return packing.pack(_documents(spark, folder), packing.read_tokenizer()).drop("token_ids")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's wording."""
    return resampling.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("n_words")
