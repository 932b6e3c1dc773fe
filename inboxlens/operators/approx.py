"""Approximate aggregates for very large event tables.

Distinct people use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``). Both keep a
bounded sketch per group in every map task, so they need one shuffle of
sketches instead of a shuffle of per-person rows. Counts and sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.operators.aggregate import approx_cells, report_events

# Rank accuracy of the quantile summaries: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_unique_cells(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per event type (every id with events, in the catalog or not), message and month: exact events and estimated people."""
    ev = report_events(events, catalog, config, None, ["message_id"]).where(F.col("metric_id").isNotNull())
    c = approx_cells(ev, ["message_id"], keys=["metric_id"])
    return c.select("metric_id", "message_id", "month", "n", F.col("people").alias("people_estimate"))


def approx_order_value_quantiles(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per attributed flow: exact order count and approximate median and 90th percentile of order value."""
    ev = report_events(events, catalog, config, [config.names.placed_order], ["attributed_flow_id"])
    valued = ev.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    per_flow = valued.groupBy("attributed_flow_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_flow.select(
        "attributed_flow_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
