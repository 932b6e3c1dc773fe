"""Explicit-schema readers for the exported Parquet tables.

Every table is read with its declared schema, so a file with extra columns or a
different physical column order still yields the declared columns, and Catalyst
can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from inboxlens.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the exported tables of one folder.

    Each table is read once per ``Tables`` object, so a job that uses a table in
    several branches builds every branch on the same scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def events(self) -> DataFrame:
        return self._read("metric_events")

    @cached_property
    def catalog(self) -> DataFrame:
        return self._read("metric_catalog")

    @cached_property
    def profiles(self) -> DataFrame:
        return self._read("profiles")

    @cached_property
    def segments(self) -> DataFrame:
        return self._read("segments")

    @cached_property
    def members(self) -> DataFrame:
        return self._read("segment_members")

    @cached_property
    def aggregate_responses(self) -> DataFrame:
        return self._read("aggregate_responses")

    @cached_property
    def timelines(self) -> DataFrame:
        return self._read("timelines")

    @cached_property
    def report_history_path(self) -> str:
        return table_path(self.root, "report_history")
