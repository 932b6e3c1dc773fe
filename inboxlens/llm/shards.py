"""Contiguous shards of nearly equal byte size, from prefix sums over all documents.

Documents are dealt to tasks by ranges of ``doc_id`` and keep their place in a
stored table. Each range's total gives the bytes and rows before it, so the sum
up to any document needs only the documents of its own range. Equal targets cut
that sum: a document goes to the shard in which its middle byte lies.

Null texts count as empty. Documents without an id come first; repeated rows each
have a place of their own. An empty table gives an empty result. A shard can be
empty where a single document is larger than the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.llm.storage import stored

# Bytes that a shard file needs for each document besides its text.
ROW_BYTES = 16


def placed(docs: DataFrame) -> DataFrame:
    """Size and checksum of each document with the task (``part``) that holds its range of ids."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        docs["doc_id"],
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("place"),  # lets many rows of one id go to several tasks
    )
    ranges = rows.repartitionByRange("doc_id", "text_crc32", "place")
    return stored(ranges.withColumn("part", F.spark_partition_id()), "shard-rows")


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and the gapless ``slot`` in it, for every document."""
    rows = placed(docs)
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    before = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    own = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "place")
    middle = F.col("bytes_before") + F.sum("size").over(own) - F.col("size") / 2
    spread = rows.join(stored(before, "shard-offsets"), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(own)).alias("row"),
    )
    spread = stored(spread, "sharded-rows")
    firsts = spread.groupBy("shard").agg(F.min("row").alias("first_row"))
    return spread.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )
