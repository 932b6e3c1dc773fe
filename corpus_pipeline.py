"""Raw documents to training tokens in five stages.

Each stage takes what the one before kept. Its result is written to the shared
folder and read again, so a stage never repeats an earlier one.

Null texts count as empty. The quality rules drop them, very short texts and other
poor ones; of repeated rows and near copies the one with the smallest ``doc_id``
stays. Texts are worked on whole, in batches of bounded size. An empty table gives
no rows. Other columns of ``documents`` are passed on unchanged up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.llm import decontamination, personal_data, piece_tokens, quality_rules, similarity_join
from inboxlens.llm.jobs import table, tokenizer_file
from inboxlens.llm.storage import send_small_batches, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. As the first stage, it also sets the session's batches for all of them."""
    send_small_batches(spark)
    return quality_rules.good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity_join.one_of_each_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passages worth mentioning."""
    return decontamination.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redacted_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    encoded = piece_tokens.encode(docs, tokenizer_file("piece_bpe_32k.model"), ["doc_id", "lang", "source"])
    return encoded.select("doc.*", "ids")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark),
    ("personal data", personal),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
