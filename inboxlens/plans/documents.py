"""Jobs over the stored service replies: aggregate series and timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators import documents as D
from inboxlens.sources.tables import Tables


def scan_aggregate_series(spark: SparkSession, root: str) -> DataFrame:
    """Stored aggregate replies as one row per series, measurement and month."""
    return D.scan_aggregate_series(Tables(spark, root).aggregate_responses)


def validate_series(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Stored aggregate series split into valid and rejected, with the reason."""
    return D.validate_series(Tables(spark, root).aggregate_responses, strict=strict)


def series_total(spark: SparkSession, root: str) -> DataFrame:
    """Total of the requested measurement per stored aggregate reply."""
    return D.series_total(Tables(spark, root).aggregate_responses)


def scan_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Stored timelines as one row per entry."""
    return D.scan_timeline(Tables(spark, root).timelines)


def timeline_head(spark: SparkSession, root: str) -> DataFrame:
    """Per stored timeline: count, first entry time and conversions."""
    return D.timeline_head(Tables(spark, root).timelines)


def timeline_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per stored timeline: conversion rate and its two-decimal percent text."""
    return D.timeline_conversion_rate(Tables(spark, root).timelines)


def epoch_to_utc_text(spark: SparkSession, root: str) -> DataFrame:
    """Every stored timeline entry's timestamp as UTC clock text."""
    return D.epoch_to_utc_text(Tables(spark, root).timelines)


def newest_timeline_id(timelines: DataFrame) -> int | None:
    """The most recently fetched timeline (ties: greatest id)."""
    row = timelines.select("timeline_id", "fetched_at").orderBy(F.desc("fetched_at"), F.desc("timeline_id")).first()
    return row["timeline_id"] if row else None


def metric_timelines(spark: SparkSession, root: str, seed_timeline_id: int | None = None) -> DataFrame:
    """For each entry of a seed timeline (default: the newest), the timelines of its event type."""
    timelines = Tables(spark, root).timelines
    if seed_timeline_id is None:
        seed_timeline_id = newest_timeline_id(timelines)
    return D.metric_timelines(timelines, seed_timeline_id if seed_timeline_id is not None else -1)
