"""Report-history jobs: the daily refresh, backfills and history maintenance.

The exported ``report_history`` table is the starting history. Jobs that
change the history work on a versioned copy below the session's shared work
folder (``spark.checkpoint.dir``) and return the table they leave behind.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from inboxlens.config import DEFAULT_CONFIG, ReportConfig, local_time
from inboxlens.operators import history as H
from inboxlens.operators.backfill import backfill_batches
from inboxlens.plans.reporting import kpi_report
from inboxlens.schemas import REPORT
from inboxlens.sources.tables import Tables
from inboxlens.sources.versioned import VersionedTable, fresh_folder, remove_own_path

UPSERT_AS_OF = datetime(2024, 4, 15, 16, 57, tzinfo=timezone.utc)
BACKFILL_FIRST_DAY = date(2024, 4, 1)
BACKFILL_LAST_DAY = date(2024, 4, 30)


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The exported report history, read with the declared schema; columns are matched by name."""
    return spark.read.schema(REPORT).parquet(Tables(spark, root).report_history_path)


def working_history(spark: SparkSession, root: str) -> VersionedTable:
    """A new versioned history table seeded from the exported one, conformed to the report schema."""
    table = VersionedTable(spark, fresh_folder(spark, "report-history"))
    H.ensure_table(table, stored_history(spark, root))
    return table


def conform_table_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored history brought to the declared schema by column name, persisted."""
    return working_history(spark, root).read(REPORT)


def deduplicate_history(spark: SparkSession, root: str) -> DataFrame:
    """The history rewritten without rows repeated in every column."""
    table = working_history(spark, root)
    table.write(H.deduplicate(table.read(REPORT)))
    return table.read(REPORT)


def history_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Report keys with more than one distinct stored row."""
    return H.history_conflicts(stored_history(spark, root))


def history_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month and title: days covered and the mean open, click and conversion rates."""
    return H.history_monthly_trend(stored_history(spark, root))


def history_latest(spark: SparkSession, root: str) -> DataFrame:
    """The report rows of the latest real date in the history."""
    return H.history_latest(stored_history(spark, root))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Report days missing from the history between each title's first and last report."""
    return H.history_gaps(stored_history(spark, root))


def stage_batch(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The run's report rows staged under a run-unique folder and read back without repeats.

    The staged rows are checkpointed (to the session's checkpoint folder) before
    the staging folder is removed, so the returned table outlives the staging.
    """
    folder = fresh_folder(spark, "report-staging")
    try:
        staged = H.stage(spark, kpi_report(spark, root, config), folder)
        return staged.checkpoint(eager=True)
    finally:
        remove_own_path(spark, folder)


def upsert_report(spark: SparkSession, root: str, as_of: datetime = UPSERT_AS_OF) -> DataFrame:
    """The history after merging one run's report rows (no duplicate removal)."""
    config = DEFAULT_CONFIG.with_as_of(as_of)
    table = working_history(spark, root)
    table.write(H.upsert(table.read(REPORT), kpi_report(spark, root, config)))
    return table.read(REPORT)


def daily_kpi_refresh(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole daily job: the day's report rows upserted into the history, repeats removed."""
    table = VersionedTable(spark, fresh_folder(spark, "report-history"))
    H.refresh(table, kpi_report(spark, root, config), seed=stored_history(spark, root))
    return table.read(REPORT)


def refresh_table(spark: SparkSession, root: str, table: VersionedTable, config: ReportConfig) -> None:
    """Run the daily refresh for ``config.as_of`` against an existing history table."""
    H.refresh(table, kpi_report(spark, root, config), seed=stored_history(spark, root))


def report_backfill(
    spark: SparkSession,
    root: str,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The history after a refresh for every local day from ``first_day`` to ``last_day``.

    Day D runs as of 23:57 local time. The days' batches hold disjoint keys, so
    upserting them in date order equals one upsert of all of them; they are
    computed in one pass and published as one version. A stopped backfill has
    published nothing, so running it again starts from the first day.
    """
    t = Tables(spark, root)
    day_config = config.with_as_of(local_time(first_day, 23, 57, config.report_tz))
    batches = backfill_batches(t.events, t.catalog, t.profiles, t.segments, t.members, day_config, first_day, last_day)
    table = VersionedTable(spark, fresh_folder(spark, "report-history"))
    H.refresh(table, batches, seed=stored_history(spark, root))
    return table.read(REPORT)
