"""Ingest of raw exported events into the clean, month-partitioned event table.

Rows whose ``metric_id`` is unknown to the catalog are set aside in a
quarantine table with a reason. Of the remaining rows, one per ``event_id`` is
kept: the copy that arrived first. Null id dimensions become ``''``; text is
otherwise kept byte for byte. The clean table is partitioned by the UTC month of
``occurred_at``, so report jobs read only the months of their period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.timecols import month_start
from inboxlens.operators.catalog import catalog_ids
from inboxlens.operators.events import first_copies, with_blank_dimensions
from inboxlens.schemas import CLEAN_EVENTS, METRIC_EVENTS, QUARANTINE
from inboxlens.sources.versioned import VersionedTable

UNKNOWN_METRIC = "unknown metric_id"


def split_known(events: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a catalog ``metric_id`` and, separately, the other rows with a reason."""
    ids = catalog_ids(catalog).select("metric_id")
    known = events.join(ids, "metric_id", "left_semi")
    unknown = events.join(ids, "metric_id", "left_anti").withColumn("reason", F.lit(UNKNOWN_METRIC))
    return known, unknown


def clean_events(known: DataFrame) -> DataFrame:
    """First copies of known events with blank dimensions and the month column."""
    cols = [f.name for f in METRIC_EVENTS.fields]
    return clean_rows(first_copies(known.select(*cols), cols))


def clean_rows(first: DataFrame) -> DataFrame:
    """First copies as rows of the clean table: with blank dimensions and the month column."""
    first = with_blank_dimensions(first)
    first = first.withColumn("month", month_start(F.col("occurred_at")))
    return first.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_EVENTS.fields])


def ingest_events(
    events: DataFrame,
    catalog: DataFrame,
    clean: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Write the clean event table (partitioned by month) and the quarantine as new versions."""
    known, unknown = split_known(events, catalog)
    quarantine.write(unknown.select(*[F.col(f.name) for f in QUARANTINE.fields]))
    # Dealt out by month, so that the number of files follows the size of the data;
    # adaptive execution splits large months. Sorting keeps one open file per task.
    by_month = clean_events(known).hint("rebalance", "month")
    clean.write(by_month.sortWithinPartitions("month", "event_id"), partition_by=["month"])
