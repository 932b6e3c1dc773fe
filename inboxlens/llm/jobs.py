"""Ready-made jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import (
    decontamination,
    personal_data,
    piece_tokens,
    quality_model,
    quality_rules,
    shards,
    similarity_join,
    token_alignment,
    token_files,
    url_filter,
    web_archive,
)
from inboxlens.sources.tables import table_path
from inboxlens.sources.versioned import fresh_folder

# The id that closes each document in the token files.
END_ID = 1
SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_rules.quality_report(table(spark, folder, "documents"))


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    return piece_tokens.round_trip(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, number of ids and checksum, read back from newly written token files."""
    target = fresh_folder(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_tokens(spark, target, with_ids=False)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in every document."""
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return similarity_join.near_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size, digest and record type."""
    target = fresh_folder(spark, "archives")
    web_archive.write_archives(table(spark, folder, "pages"), target)
    return web_archive.record_report(web_archive.read_archives(spark, target))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in ``SHARDS`` contiguous shards of nearly equal bytes."""
    placed = shards.balanced_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality score of every document."""
    return quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.findings_report(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of a byte-level and a SentencePiece tokenizer that cover the same text, in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.aligned_tokens(table(spark, folder, "documents"), *files)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page, by given rules and rules mined from their verdicts."""
    return url_filter.judged_urls(table(spark, folder, "pages"))
