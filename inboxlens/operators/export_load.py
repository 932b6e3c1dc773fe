"""Loading an account's exported JSON pages into the tables that the report reads.

The export has one folder for each table, named like the table, with one JSON
document per file: ``{"data": [{"id": ..., "attributes": {...}}], "links":
{"self": page number}}``. A document may stand on one line or be indented.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from inboxlens.schemas import TABLE_SCHEMAS
from inboxlens.sources.documents import read_documents
from inboxlens.sources.tables import table_path

# Tables of the export with their id columns.
EXPORTED = {"profiles": "profile_id", "metric_catalog": "metric_id", "segments": "segment_id"}
REJECTED = "rejected_documents"


def page_schema(name: str) -> StructType:
    """The page document of a table: every column but the id and the page number is an attribute."""
    columns = [f for f in TABLE_SCHEMAS[name].fields if f.name not in (EXPORTED[name], "page")]
    item = StructType([StructField("id", StringType()), StructField("attributes", StructType(columns))])
    links = StructType([StructField("self", LongType())])
    return StructType([StructField("data", ArrayType(item)), StructField("links", links)])


def page_items(documents: DataFrame, name: str) -> DataFrame:
    """One row for each item of the usable ``documents``, in the form of table ``name``; repeated items stay."""
    items = documents.where("reason is null").select(
        F.col("doc.links.self").alias("page"), F.explode("doc.data").alias("item")
    )
    source = {EXPORTED[name]: F.col("item.id"), "page": F.col("page")}
    columns = [
        source.get(f.name, F.col(f"item.attributes.{f.name}")).cast(f.dataType).alias(f.name)
        for f in TABLE_SCHEMAS[name].fields
    ]
    return items.select(*columns)


def load_export(spark: SparkSession, export: str, target: str) -> None:
    """Write the tables of the export in folder ``export`` to the new folder ``target``.

    ``target`` can then be read like any folder of tables. Documents that are cut
    off or error replies give no rows; they are set aside in its table
    ``rejected_documents`` with their table, file, text and reason.
    """
    rejected = []
    for name in EXPORTED:
        documents = read_documents(spark, os.path.join(export, name), page_schema(name), indented=True)
        page_items(documents, name).write.parquet(table_path(target, name))
        rejected.append(documents.where("reason is not null").select(F.lit(name).alias("table"), "file", "text", "reason"))
    everything = rejected[0].unionByName(rejected[1]).unionByName(rejected[2])
    everything.write.parquet(table_path(target, REJECTED))
