"""Aggregate series and timelines from the stored service replies."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from inboxlens.functions.rates import rate
from inboxlens.functions.timecols import epoch_seconds_utc_text
from inboxlens.operators.aggregate import series_sum
from inboxlens.sources.documents import parse_aggregate_replies, parse_timelines, series_list


def scan_aggregate_series(responses: DataFrame) -> DataFrame:
    """One row per reply, series, measurement and month position; non-replies give no rows."""
    parsed = parse_aggregate_replies(responses).where("is_reply")
    series = parsed.select(
        "response_id",
        "metric_id",
        F.col("reply.data.attributes.dates").alias("dates"),
        F.posexplode(series_list()).alias("series_index", "s"),
    )
    measures = series.select(
        "response_id",
        "metric_id",
        "dates",
        "series_index",
        F.col("s.dimensions").alias("dimensions"),
        F.explode(F.col("s.measurements")).alias("measurement", "values"),
    )
    months = measures.select(
        "response_id",
        "metric_id",
        "series_index",
        "dimensions",
        "measurement",
        "dates",
        F.posexplode("values").alias("month_index", "value"),
    )
    return months.select(
        "response_id",
        "metric_id",
        F.col("series_index").cast("int"),
        "dimensions",
        "measurement",
        F.col("month_index").cast("int"),
        F.substring(F.get("dates", F.col("month_index")), 1, 10).try_cast("date").alias("month"),
        F.col("value").cast("double"),
    )


REASONS = ["error_reply", "bad_body", "missing_measurement", "wrong_length", "null_value"]


def validate_series(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Valid and rejected series with the first reason that applies; ``strict`` fails on any rejection."""
    parsed = parse_aggregate_replies(responses)
    bodies = parsed.where(~F.col("is_reply")).select(
        "response_id",
        F.lit(None).cast("int").alias("series_index"),
        F.when(F.col("reply.errors").isNotNull(), F.lit("error_reply")).otherwise(F.lit("bad_body")).alias("reason"),
    )
    series = parsed.where("is_reply").select(
        "response_id",
        "requested",
        F.size("reply.data.attributes.dates").alias("expected"),
        F.posexplode(series_list()).alias("series_index", "s"),
    )
    values = F.when(F.col("requested").isNotNull(), F.try_element_at("s.measurements", F.col("requested")))
    reason = (
        F.when(values.isNull(), F.lit("missing_measurement"))
        .when(F.size(values) != F.col("expected"), F.lit("wrong_length"))
        .when(F.exists(values, lambda x: x.isNull()), F.lit("null_value"))
    )
    checked = series.select("response_id", F.col("series_index").cast("int"), reason.alias("reason"))
    out = checked.unionByName(bodies).withColumn("valid", F.col("reason").isNull())
    out = out.select("response_id", "series_index", "valid", "reason")
    if strict:
        failure = F.raise_error(F.concat(F.lit("rejected aggregate series: "), F.col("reason")))
        # The filter evaluates raise_error on every rejected row, so the job fails there.
        out = out.where(F.when(~F.col("valid"), failure).isNull())
    return out


def series_total(responses: DataFrame) -> DataFrame:
    """Per reply: the sum of the requested measurement over all series and months."""
    parsed = parse_aggregate_replies(responses).where("is_reply")
    m = F.col("requested")

    def add(acc, s):
        vals = F.when(m.isNotNull(), F.try_element_at(s.getField("measurements"), m))
        return acc + F.when(vals.isNotNull(), series_sum(vals)).otherwise(F.lit(0.0))

    total = F.aggregate(series_list(), F.lit(0.0), add)
    return parsed.select("response_id", "metric_id", m.alias("measurement"), total.alias("total"))


def scan_timeline(timelines: DataFrame) -> DataFrame:
    """One row per timeline entry (in list order); timelines without entries keep one empty row."""
    parsed = parse_timelines(timelines)
    rows = parsed.select(
        "timeline_id",
        "metric_id",
        F.col("doc.count").alias("timeline_count"),
        F.posexplode_outer("doc.data").alias("entry_index", "e"),
    )
    return rows.select(
        "timeline_id",
        "metric_id",
        "timeline_count",
        F.col("entry_index").cast("int"),
        F.col("e.statistic_id").alias("statistic_id"),
        F.timestamp_seconds("e.timestamp").alias("entry_at"),
        F.col("e.conversion_count").alias("conversion_count"),
    )


def timeline_head(timelines: DataFrame) -> DataFrame:
    """Per timeline: its count, and the first entry's time and conversions (0 when absent)."""
    parsed = parse_timelines(timelines)
    first = F.get("doc.data", 0)
    return parsed.select(
        "timeline_id",
        F.col("doc.count").alias("timeline_count"),
        F.timestamp_seconds(first.getField("timestamp")).alias("first_at"),
        F.coalesce(first.getField("conversion_count"), F.lit(0).cast("long")).alias("first_conversions"),
    )


@pandas_udf(StringType())
def percent_text(rates: pd.Series) -> pd.Series:
    """Two-decimal percent text, rounded from the exact binary value with ties to even."""
    return rates.map(lambda r: None if pd.isna(r) else f"{r:.2f}%")


def timeline_conversion_rate(timelines: DataFrame) -> DataFrame:
    """Per timeline: first entry's conversions over its count, in percent, and as two-decimal text."""
    heads = timeline_head(timelines)
    pct = F.when(F.col("timeline_count").isNotNull(), rate(F.col("first_conversions"), F.col("timeline_count")))
    with_rate = heads.select("timeline_id", pct.alias("rate"))
    return with_rate.withColumn("rate_text", percent_text("rate"))


def epoch_to_utc_text(timelines: DataFrame) -> DataFrame:
    """Every timeline entry's epoch-second timestamp as UTC ``yyyy-MM-dd HH:mm:ss`` text."""
    parsed = parse_timelines(timelines)
    rows = parsed.select("timeline_id", F.posexplode("doc.data").alias("entry_index", "e"))
    return rows.select(
        "timeline_id",
        F.col("entry_index").cast("int"),
        epoch_seconds_utc_text(F.col("e.timestamp")).alias("utc_text"),
    )


def metric_timelines(timelines: DataFrame, seed_timeline_id: int) -> DataFrame:
    """For each entry of the seed timeline, the stored timelines of that entry's event type."""
    seed = parse_timelines(timelines.where(F.col("timeline_id") == F.lit(seed_timeline_id)))
    entries = seed.select(F.posexplode("doc.data").alias("seed_position", "e")).select(
        F.col("seed_position").cast("int"), F.col("e.statistic_id").alias("statistic_id")
    )
    return entries.join(
        timelines.select(F.col("metric_id").alias("statistic_id"), "timeline_id", "fetched_at"),
        "statistic_id",
        "inner",
    ).select("seed_position", "statistic_id", "timeline_id", "fetched_at")
