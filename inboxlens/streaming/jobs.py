"""Streaming jobs over an event feed folder: ingest, monthly cells and the report counters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inboxlens.config import DEFAULT_CONFIG, ReportConfig
from inboxlens.operators.counters import COUNTER_NAMES
from inboxlens.schemas import CLEAN_EVENTS
from inboxlens.sources.tables import Tables
from inboxlens.streaming.cells import MonthlyCells, StreamingCounters
from inboxlens.streaming.ingest import start_ingest


class StreamLayout:
    """Where one streaming pipeline keeps its tables and its checkpoint."""

    def __init__(self, root: str):
        self.root = root
        self.clean = os.path.join(root, "clean_events")
        self.quarantine = os.path.join(root, "quarantine")
        self.cells = os.path.join(root, "monthly_cells_log")
        self.counters = os.path.join(root, "counter_cells_log")
        self.checkpoint = os.path.join(root, "checkpoint")


def run_pipeline(
    spark: SparkSession,
    feed_path: str,
    tables_root: str,
    layout: StreamLayout,
    config: ReportConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> tuple[MonthlyCells, StreamingCounters]:
    """Process everything available in the feed (ingest, monthly cells, counter cells), then stop.

    Running it again with the same layout continues from the checkpoint.
    """
    catalog = Tables(spark, tables_root).catalog
    monthly = MonthlyCells(layout.cells)
    counters = StreamingCounters(catalog, config, layout.counters)
    query = start_ingest(
        spark,
        feed_path,
        catalog,
        layout.clean,
        layout.quarantine,
        layout.checkpoint,
        clean_hooks=[counters],
        event_hooks=[monthly],
        available_now=True,
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return monthly, counters


def clean_table(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The pipeline's clean event table."""
    return spark.read.schema(CLEAN_EVENTS).parquet(layout.clean)


def counter_summary(
    spark: SparkSession, tables_root: str, counters: StreamingCounters
) -> DataFrame:
    """The current counter row: streamed counter cells plus profiles and segments read whole."""
    t = Tables(spark, tables_root)
    return counters.result(spark, t.profiles, t.segments, t.members).select(*COUNTER_NAMES)
