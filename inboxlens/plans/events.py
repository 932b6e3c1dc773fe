"""Event jobs: filters, type names, monthly cells, recent events, local-day columns and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_CONFIG, ReportConfig
from inboxlens.functions.timecols import date_label, local_date, local_day_start
from inboxlens.operators.aggregate import metric_aggregate, report_events, to_series
from inboxlens.operators.catalog import catalog_ids, with_metric_names
from inboxlens.operators.events import (
    EVENT_COLUMNS,
    attributed,
    dedup_events,
    first_copies,
    first_copies_in_range,
    first_copies_where,
    newest_first_copies,
    with_blank_dimensions,
)
from inboxlens.operators.ingest import ingest_events
from inboxlens.schemas import CLEAN_EVENTS
from inboxlens.sources.tables import Tables
from inboxlens.sources.versioned import VersionedTable, fresh_folder


def filter_time_range(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events of the report period (``start <= occurred_at < end``), null id dimensions as ''."""
    events = first_copies_in_range(Tables(spark, root).events, config.start, config.end, EVENT_COLUMNS)
    return with_blank_dimensions(events).select(*EVENT_COLUMNS)


def top_message(events: DataFrame, catalog: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> str | None:
    """The campaign message with the most deliveries in the report period (ties: smallest id)."""
    delivered = report_events(events, catalog, config, [config.names.received], ["message_id"])
    top = (
        delivered.where(F.col("message_id") != "")
        .groupBy("message_id")
        .count()
        .orderBy(F.desc("count"), "message_id")
        .limit(1)
        .collect()
    )
    return top[0]["message_id"] if top else None


def filter_dimension(spark: SparkSession, root: str, message_id: str | None = None) -> DataFrame:
    """Events of one campaign message, all times (default: the message with most deliveries)."""
    t = Tables(spark, root)
    if message_id is None:
        message_id = top_message(t.events, t.catalog)
    return first_copies_where(t.events, F.col("message_id") == F.lit(message_id), EVENT_COLUMNS)


def filter_attributed(spark: SparkSession, root: str) -> DataFrame:
    """Events credited to a message, all times, null id dimensions as ''."""
    events = with_blank_dimensions(dedup_events(Tables(spark, root).events))
    return attributed(events).select(*EVENT_COLUMNS)


def resolve_metric_names(
    spark: SparkSession, root: str, names: list[str] | None = None, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Events of the named types with their type name, all times."""
    t = Tables(spark, root)
    cols = ["event_id", "metric_id", "profile_id", "occurred_at"]
    events = first_copies(t.events.select("ingested_at", *cols), cols)
    named = with_metric_names(events, t.catalog, names or config.names.all())
    return named.select("event_id", "metric_id", "name", "profile_id", "occurred_at")


def recent_events(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The ``n`` newest events (latest ``occurred_at``, ties by greater ``event_id``), ranked from 1."""
    cols = ["event_id", "metric_id", "profile_id", "occurred_at"]
    newest = newest_first_copies(Tables(spark, root).events, n, cols)
    order = [F.desc("occurred_at"), F.desc("event_id")]
    ranked = newest.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *cols)


def local_day_cutoff(spark: SparkSession, root: str, zone: str = "Asia/Bangkok") -> DataFrame:
    """Per event: its local date in ``zone`` and the instant that local day starts."""
    cols = ["event_id", "occurred_at"]
    events = first_copies(Tables(spark, root).events.select("ingested_at", *cols), cols)
    return events.select(
        "event_id",
        local_date(F.col("occurred_at"), zone).alias("local_day"),
        local_day_start(F.col("occurred_at"), zone).alias("day_start"),
    )


def report_date_label(spark: SparkSession, root: str, zone: str = "Asia/Bangkok") -> DataFrame:
    """Per event: its local date in ``zone`` as ``MM-dd-yyyy`` text."""
    cols = ["event_id", "occurred_at"]
    events = first_copies(Tables(spark, root).events.select("ingested_at", *cols), cols)
    return events.select("event_id", date_label(local_date(F.col("occurred_at"), zone)).alias("label"))


def metric_catalog_ids(spark: SparkSession, root: str) -> DataFrame:
    """The account's event types, one row per metric id."""
    return catalog_ids(Tables(spark, root).catalog)


def aggregate_count(
    spark: SparkSession,
    root: str,
    name: str = "Received Email",
    by: tuple[str, ...] = ("message_id",),
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Monthly event counts per event type and dimension values."""
    t = Tables(spark, root)
    agg = metric_aggregate(t.events, t.catalog, config, name, list(by))
    return agg.select("metric_id", *by, "month", "n")


def aggregate_unique(
    spark: SparkSession,
    root: str,
    name: str = "Clicked Email",
    by: tuple[str, ...] = ("message_id",),
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Monthly distinct people per event type and dimension values."""
    t = Tables(spark, root)
    agg = metric_aggregate(t.events, t.catalog, config, name, list(by))
    return agg.select("metric_id", *by, "month", "people")


def aggregate_sum_value(
    spark: SparkSession,
    root: str,
    name: str = "Placed Order",
    by: tuple[str, ...] = ("flow_id",),
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Monthly exact summed value per event type and dimension values."""
    t = Tables(spark, root)
    agg = metric_aggregate(t.events, t.catalog, config, name, list(by))
    return agg.select("metric_id", *by, "month", "total")


def aggregate_multi_dimension(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Order cells by attributed message and flow, attributed orders only: n, people and total."""
    t = Tables(spark, root)
    by = ["attributed_message_id", "attributed_flow_id"]
    agg = metric_aggregate(
        t.events, t.catalog, config, config.names.placed_order, by, where=F.col("attributed_message_id") != ""
    )
    return agg.select("metric_id", *by, "month", "n", "people", "total")


def aggregate_series(
    spark: SparkSession,
    root: str,
    name: str = "Received Email",
    by: tuple[str, ...] = ("message_id",),
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One series per event type and dimensions with five monthly counts and uniques."""
    t = Tables(spark, root)
    agg = metric_aggregate(t.events, t.catalog, config, name, list(by))
    return to_series(agg, list(by), config.months())


def event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw events into a clean month-partitioned table and read it back."""
    t = Tables(spark, root)
    clean = VersionedTable(spark, fresh_folder(spark, "clean-events"))
    quarantine = VersionedTable(spark, fresh_folder(spark, "event-quarantine"))
    ingest_events(t.events, t.catalog, clean, quarantine)
    return clean.read(CLEAN_EVENTS)

