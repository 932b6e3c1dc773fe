"""Stored JSON replies of the marketing service, parsed with explicit schemas.

Aggregate replies hold monthly series (``data.attributes.data``), timeline
replies hold a ``count`` and a newest-first list of entries. Paged exports hold
a ``data`` list and a ``links.next`` cursor. Parsing is permissive: cut-off or
foreign JSON yields null fields instead of failing the job, and the callers
decide what such a document means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from inboxlens.schemas import AGGREGATE_REPLY, AGGREGATE_REQUEST, TIMELINE_BODY


def parse_aggregate_replies(responses: DataFrame) -> DataFrame:
    """Add ``reply`` (parsed body), ``is_reply`` and ``requested`` (first requested measurement)."""
    reply = F.from_json("body", AGGREGATE_REPLY)
    request = F.from_json("request", AGGREGATE_REQUEST)
    return responses.withColumns(
        {
            "reply": reply,
            "requested": F.get(request.getField("measurements"), 0),
        }
    ).withColumn("is_reply", F.col("reply.data.attributes.data").isNotNull())


def series_list() -> Column:
    """The list of series of a parsed aggregate reply."""
    return F.col("reply.data.attributes.data")


def parse_timelines(timelines: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed timeline body (``count`` and ``data`` entries)."""
    return timelines.withColumn("doc", F.from_json("body", TIMELINE_BODY))


def read_documents(spark: SparkSession, path: str, schema: StructType, indented: bool = False) -> DataFrame:
    """One row per JSON document under ``path``: its ``file``, ``text``, parsed ``doc`` and ``reason``.

    ``reason`` is null for a usable document. It is ``error reply`` for one with
    an ``errors`` field, and ``unreadable`` for text that is cut off, is no JSON
    object, has a value of another type than ``schema`` declares, or lacks ``data``.

    Files are JSON Lines, one document per line, so the documents of a large
    file are read in parallel. With ``indented`` every file is one document, on
    one line or over several.
    """
    whole = StructType([*schema.fields, StructField("errors", ArrayType(StringType())), StructField("_bad", StringType())])
    files = spark.read.text(path, wholetext=indented).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))
    options = {"columnNameOfCorruptRecord": "_bad", "timeZone": "UTC", "allowSingleQuotes": "false"}
    parsed = files.where(F.trim("text") != "").withColumn("doc", F.from_json("text", whole, options))
    reason = F.when(F.col("doc.errors").isNotNull(), "error reply").when(
        F.col("doc._bad").isNotNull() | F.col("doc.data").isNull(), "unreadable"
    )
    return parsed.withColumn("reason", reason)


def _usable(documents: DataFrame) -> DataFrame:
    """The parsed documents; one that isn't usable stops the job, so none goes missing unseen."""
    told = F.raise_error(F.concat(F.col("reason"), F.lit(" in "), F.col("file")))
    # As a filter it also runs when a caller only counts rows.
    return documents.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(told.cast("boolean"))).select("doc")


def read_pages(spark: SparkSession, path: str, schema: StructType, indented: bool = False) -> DataFrame:
    """Concatenate the ``data`` items of every page document under ``path`` (no deduplication).

    A page that is an error reply or unreadable stops the job; see
    :func:`read_documents` for the files, and for setting such pages aside.
    """
    return _usable(read_documents(spark, path, schema, indented)).select(F.explode("doc.data").alias("item")).select("item.*")


def read_resources(spark: SparkSession, path: str, schema: StructType, indented: bool = False) -> DataFrame:
    """Single-object documents: one row per document with the fields of ``data``; strict like :func:`read_pages`."""
    return _usable(read_documents(spark, path, schema, indented)).select("doc.data.*")
