"""The report history table: schema conformance, staging, upsert and duplicate removal.

The history is a :class:`VersionedTable` keyed by ``(date, title)``. A refresh
stages the run's report rows under a folder unique to the run, merges them
into the current history (matching keys take the new values, new keys are
inserted, nothing is deleted), removes rows repeated in all thirteen columns,
and writes the result as the next version. The version becomes current only
once the write has committed, so a refresh that stops at any point leaves the
previous history current, and running it again gives the same table as one
uninterrupted run. Staged rows of another run are never read.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.timecols import date_label, parse_date_label
from inboxlens.schemas import REPORT, REPORT_KEYS, REPORT_VALUES
from inboxlens.sources.versioned import VersionedTable, list_children, new_run_id, remove_own_path

log = logging.getLogger(__name__)

REPORT_COLUMNS = [f.name for f in REPORT.fields]
STAGING = "_staging"


class ConflictingBatchError(ValueError):
    """Two different report rows were given for one ``(date, title)`` key."""


def conform(df: DataFrame) -> DataFrame:
    """Bring ``df`` to the declared report schema, matching columns by name.

    Each declared column takes the stored column of the same name cast to its
    declared type; a missing column is a typed null; other columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for f in REPORT.fields:
        src = F.col(f"`{f.name}`") if f.name in present else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def ensure_table(table: VersionedTable, seed: DataFrame | None = None) -> None:
    """Create the history (from ``seed`` or empty) when absent; otherwise persist it conformed."""
    spark = table.spark
    if not table.exists():
        source = seed if seed is not None else spark.createDataFrame([], REPORT)
        table.write(conform(source))
        return
    current = table.read()
    if [(f.name, f.dataType) for f in current.schema.fields] != [(f.name, f.dataType) for f in REPORT.fields]:
        table.write(conform(current))


def deduplicate(history: DataFrame) -> DataFrame:
    """Rows equal in all thirteen columns kept once (nulls compare equal)."""
    return conform(history).distinct()


def conflicting_keys(batch: DataFrame) -> DataFrame:
    """Non-null keys of ``batch`` that carry more than one distinct row."""
    keyed = batch.where(F.col("date").isNotNull() & F.col("title").isNotNull()).distinct()
    return keyed.groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")


def check_batch(batch: DataFrame) -> None:
    """Fail when two different rows share a non-null ``(date, title)``."""
    bad = conflicting_keys(batch).limit(5).collect()
    if bad:
        keys = ", ".join(f"({r['date']}, {r['title']})" for r in bad)
        raise ConflictingBatchError(f"report batch holds different rows for {keys}")


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` into ``target`` on ``(date, title)``; delete nothing.

    Every target row whose key equals a source key takes that source row's
    value columns (a key stored k times stays k rows); source keys without a
    match are inserted once. Keys compare by exact text, and null never matches.
    """
    target = conform(target)
    source = conform(source).distinct()
    renamed = source.select(
        *REPORT_KEYS, *[F.col(c).alias(f"_new_{c}") for c in REPORT_VALUES], F.lit(True).alias("_matched")
    )
    joined = target.join(renamed, REPORT_KEYS, "left")
    matched = F.col("_matched").isNotNull()
    updated = joined.select(
        *REPORT_KEYS,
        *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in REPORT_VALUES],
    )
    target_keys = target.select(*REPORT_KEYS).where(F.col("date").isNotNull() & F.col("title").isNotNull())
    inserted = source.join(target_keys.distinct(), REPORT_KEYS, "left_anti")
    return updated.unionByName(inserted).select(*REPORT_COLUMNS)


def staging_root(table: VersionedTable) -> str:
    """Folder below the history table that holds one staging folder per running refresh."""
    return os.path.join(table.path, STAGING)


def leftover_stages(table: VersionedTable, own_run: str | None = None) -> list[str]:
    """Staging folders of earlier runs that stopped before cleaning up; they are never read."""
    return [n for n in list_children(table.spark, staging_root(table)) if n != own_run]


def stage(spark: SparkSession, batch: DataFrame, folder: str) -> DataFrame:
    """Write the batch under ``folder`` and read it back without exact repeats.

    Fails (before anything is merged) when two different rows share a key.
    """
    conform(batch).write.mode("errorifexists").parquet(folder)
    staged = spark.read.schema(REPORT).parquet(folder).distinct()
    check_batch(staged)
    return staged


def refresh(table: VersionedTable, batch: DataFrame, seed: DataFrame | None = None) -> str:
    """Upsert one run's report rows into the history and publish the new version.

    Returns the folder of the published version. The staging folder made by this
    run is removed afterwards, also when the run fails.
    """
    spark = table.spark
    if table.exists():
        ensure_table(table)
        current = None
    else:
        # A new history is created by this run's version: the seed (or nothing) merged with the batch.
        current = conform(seed) if seed is not None else spark.createDataFrame([], REPORT)
    run_id = new_run_id()
    stale = leftover_stages(table, run_id)
    if stale:
        log.warning("ignoring staged batches of unfinished runs: %s", ", ".join(stale))
    folder = os.path.join(staging_root(table), run_id)
    try:
        staged = stage(spark, batch, folder)
        target = table.read() if current is None else current
        merged = deduplicate(upsert(target, staged))
        return table.write(merged)
    finally:
        remove_own_path(spark, folder)


def history_conflicts(history: DataFrame) -> DataFrame:
    """Keys holding more than one distinct row: stored rows and the number of variants."""
    rows = conform(history).where(F.col("date").isNotNull() & F.col("title").isNotNull())
    variants = rows.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*REPORT_KEYS).agg(
        F.sum("_n").alias("stored_rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where("variants > 1")


def dated(history: DataFrame) -> DataFrame:
    """Distinct history rows with a real ``MM-dd-yyyy`` date, plus the parsed ``day``."""
    rows = deduplicate(history).withColumn("day", parse_date_label(F.col("date")))
    return rows.where(F.col("day").isNotNull())


def history_monthly_trend(history: DataFrame) -> DataFrame:
    """Per calendar month of the report date and title: days covered and mean rates."""
    rows = dated(history)
    return rows.groupBy(F.trunc("day", "month").alias("month"), "title").agg(
        F.count_distinct("day").alias("days"),
        F.avg("open_rate").alias("avg_open_rate"),
        F.avg("click_rate").alias("avg_click_rate"),
        F.avg("conversion_rate").alias("avg_conversion_rate"),
    )


def history_latest(history: DataFrame) -> DataFrame:
    """All distinct rows of the latest real report date."""
    rows = dated(history)
    latest = rows.agg(F.max("day").alias("day"))
    return rows.join(latest, "day", "inner").select(*REPORT_COLUMNS)


def history_gaps(history: DataFrame) -> DataFrame:
    """Per title, the calendar days between its first and last real report date that have no report.

    The day range of each title is bounded by the history's own span, so the
    generated days grow with the number of report days, not with the rows.
    """
    rows = dated(history)
    span = rows.groupBy("title").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    days = span.select("title", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    present = rows.select("title", "day").distinct()
    missing = days.join(present, ["title", "day"], "left_anti")
    return missing.select(date_label(F.col("day")).alias("date"), "title", "day")
