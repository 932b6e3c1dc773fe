"""Monthly event cells: the service-side aggregate, computed on Spark.

A *cell* is ``(metric_id, dimension values, calendar month of occurred_at)``.
Per cell the engine computes ``n`` (events, with or without a profile),
``people`` (distinct non-null ``profile_id``, the service's "unique") and
``total`` (exact sum of ``value`` with two decimals, null as 0).

"Unique" totals over a period are sums of per-cell distinct counts, so one
person counts again in each month and dimension value.

The cell aggregate runs in two hash-aggregate steps: first keyed by the cell
and ``profile_id`` (with a map-side partial step, so a profile holding a large
share of events collapses to one row per map task), then keyed by the cell
alone. No single task ever receives all events of a large campaign.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.functions.dims import blank_if_null
from inboxlens.functions.timecols import month_start
from inboxlens.operators.catalog import name_lookup, with_metric_names
from inboxlens.operators.events import first_copies_in_range, first_copies_of_types, in_range, with_blank_dimensions
from inboxlens.schemas import MONEY

CELL_INPUT = ["metric_id", "profile_id", "occurred_at", "value"]


def money(c: Column) -> Column:
    """Order value as an exact two-decimal amount; null counts as 0."""
    return F.coalesce(c.cast(MONEY), F.lit(0).cast(MONEY))


def report_events(
    events: DataFrame,
    catalog: DataFrame,
    config: ReportConfig,
    names: list[str] | None,
    dimensions: list[str],
    deduplicated: bool = False,
) -> DataFrame:
    """Events of the report period whose type is one of ``names`` (``None``: every type, also those that the catalog lacks).

    The first copy of each event decides it (over all times), then the period
    filter applies, then the exact-name lookup; see :func:`first_copies_of_types`
    for how that is planned without shuffling other events' wide columns. Null id
    dimensions become ``''``; ``month`` is the calendar month in the bucket zone.
    ``deduplicated=True`` skips copy removal for an already clean event table.
    """
    carried = list(dict.fromkeys(CELL_INPUT + dimensions))
    if deduplicated:
        first = events
        if "month" in events.columns:
            # A clean table partitioned by month: read only the partitions of the period.
            months = config.months()
            first = first.where(F.col("month").between(F.lit(months[0]), F.lit(months[-1])))
        first = first.select("event_id", *carried)
        named = in_range(first, config.start, config.end)
        if names is not None:
            named = with_metric_names(named, catalog, names)
    elif names is None:
        named = first_copies_in_range(events, config.start, config.end, ["event_id", *carried])
    else:
        types = name_lookup(catalog, names)
        named = first_copies_of_types(events, types, ["event_id", *carried], config.start, config.end)
    named = with_blank_dimensions(named)
    if "bounce_type" in dimensions:
        named = named.withColumn("bounce_type", blank_if_null("bounce_type"))
    return named.withColumn("month", month_start(F.col("occurred_at"), config.bucket_tz))


def cells(events: DataFrame, by: list[str], keys: list[str] | None = None) -> DataFrame:
    """Cells of prepared events: ``n``, ``people`` and ``total`` per ``(metric_id, *by, month)``.

    ``keys`` replaces the default leading key columns (``metric_id`` and, when
    present, ``name``).
    """
    lead = keys if keys is not None else [c for c in ("metric_id", "name") if c in events.columns]
    cell_key = [*lead, *by, "month"]
    per_person = events.groupBy(*cell_key, "profile_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(money(F.col("value"))).alias("total"),
    )
    return per_person.groupBy(*cell_key).agg(
        F.sum("n").alias("n"),
        F.count("profile_id").alias("people"),
        F.sum("total").cast(MONEY).alias("total"),
    )


# Relative standard deviation of the HyperLogLog++ sketches behind approximate distinct counts.
APPROX_RSD = 0.01


def approx_cells(events: DataFrame, by: list[str], keys: list[str] | None = None) -> DataFrame:
    """Like :func:`cells`, with ``people`` estimated by HyperLogLog++ in a single aggregation.

    Each map task keeps one fixed-size sketch per cell, so no shuffle carries
    per-person rows; counts and totals stay exact.
    """
    lead = keys if keys is not None else [c for c in ("metric_id", "name") if c in events.columns]
    return events.groupBy(*lead, *by, "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("profile_id", APPROX_RSD).alias("people"),
        F.sum(money(F.col("value"))).cast(MONEY).alias("total"),
    )


def metric_aggregate(
    events: DataFrame,
    catalog: DataFrame,
    config: ReportConfig,
    name: str,
    by: list[str],
    where: Column | None = None,
) -> DataFrame:
    """Monthly cells of one event type name grouped by ``by``, optionally under a predicate."""
    prepared = report_events(events, catalog, config, [name], by)
    if where is not None:
        prepared = prepared.where(where)
    return cells(prepared, by, keys=["metric_id"])


def month_sequence(months: list[date]) -> Column:
    """The report months as an array literal of dates."""
    return F.array(*[F.lit(m) for m in months])


def to_series(cell_df: DataFrame, by: list[str], months: list[date]) -> DataFrame:
    """One row per ``(metric_id, dimensions)``: month-ordered arrays of counts and uniques.

    Months without events hold 0. Each series gathers at most one entry per
    report month, so the collected maps are bounded by the number of months.
    """
    grouped = cell_df.groupBy("metric_id", *by).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("_n"),
        F.map_from_entries(F.collect_list(F.struct("month", "people"))).alias("_p"),
    )
    seq = month_sequence(months)
    return grouped.select(
        "metric_id",
        F.array(*[F.col(c) for c in by]).alias("dimensions"),
        F.transform(seq, lambda m: F.coalesce(F.element_at("_n", m), F.lit(0).cast("long"))).alias("monthly_count"),
        F.transform(seq, lambda m: F.coalesce(F.element_at("_p", m), F.lit(0).cast("long"))).alias("monthly_unique"),
    )


def series_sum(values: Column) -> Column:
    """Sum of a numeric array with null elements as 0; 0.0 for an empty or null array."""
    return F.coalesce(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0))),
        F.lit(0.0),
    )
