"""Approximate aggregates against exact brute-force results on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from inboxlens.operators.reconcile import reconcile_aggregates
from inboxlens.plans import insights, reporting
from inboxlens.plans.reporting_sql import PERIOD_EVENTS_CTE

# Every event type counts, whether the catalog lists it or not.
EXACT_CELLS_SQL = """
WITH firsts AS (
    SELECT * FROM metric_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT metric_id, coalesce(message_id, ''), date_trunc('month', occurred_at)::DATE, count(*), count(DISTINCT profile_id)
FROM firsts
WHERE occurred_at >= '2023-12-01' AND occurred_at < '2024-04-30' AND metric_id IS NOT NULL
GROUP BY 1, 2, 3"""


def within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_unique_cells_estimates(spark, sf001, duck_sf001):
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in duck_sf001.execute(EXACT_CELLS_SQL).fetchall()}
    got = insights.approx_unique_cells(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, people = exact[(r["metric_id"], r["message_id"], r["month"])]
        assert r["n"] == n
        assert within(r["people_estimate"], people)


def test_order_value_quantiles_have_close_ranks(spark, sf001, duck_sf001):
    values = duck_sf001.execute(
        f"""WITH {PERIOD_EVENTS_CTE.strip()}
        SELECT attributed_flow_id, list(value ORDER BY value) FROM period_events
        WHERE name = 'Placed Order' AND value IS NOT NULL GROUP BY 1"""
    ).fetchall()
    by_flow = {k: v for k, v in values}
    got = insights.approx_order_value_quantiles(spark, sf001).collect()
    assert {r["attributed_flow_id"] for r in got} == set(by_flow)
    for r in got:
        vals = by_flow[r["attributed_flow_id"]]
        n = len(vals)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approximate_counter_summary(spark, sf001):
    exact = reporting.counter_summary(spark, sf001).collect()[0].asDict()
    approx = insights.approx_counter_summary(spark, sf001).collect()[0].asDict()
    estimated = {"delivered_unique", "opened", "clicked", "bounced", "viewed_product", "active_on_site", "attributed_buyers"}
    for k, v in exact.items():
        if k in estimated:
            assert v > 0 and abs(approx[k] - v) <= 0.1 * v
        else:
            assert approx[k] == v


def test_reconcile_finds_only_altered_numbers(spark, sf001):
    # Replies made up for the test from recomputed cells: exact ones, then one altered number.
    cells = insights.I.report_events(
        spark.read.parquet(f"{sf001}/metric_events.parquet"),
        spark.read.parquet(f"{sf001}/metric_catalog.parquet"),
        insights.DEFAULT_CONFIG,
        ["Received Email"],
        ["message_id"],
    )
    counts = cells.groupBy("metric_id", "message_id", "month").count()
    months = ["2023-12-01", "2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]
    series = counts.groupBy("metric_id", "message_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("month").cast("string"), "count"))).alias("m")
    )
    values = F.array(*[F.coalesce(F.element_at("m", F.lit(d)), F.lit(0)) for d in months])
    body = F.to_json(
        F.struct(
            F.struct(
                F.struct(
                    F.array(*[F.lit(d + "T00:00:00+00:00") for d in months]).alias("dates"),
                    F.array(
                        F.struct(
                            F.array("message_id").alias("dimensions"),
                            F.create_map(F.lit("count"), values).alias("measurements"),
                        )
                    ).alias("data"),
                ).alias("attributes")
            ).alias("data")
        )
    )
    request = F.lit('{"by": ["$message"], "measurements": ["count"], "interval": "month"}')
    replies = series.select(
        F.monotonically_increasing_id().alias("response_id"),
        "metric_id",
        F.current_timestamp().alias("requested_at"),
        request.alias("request"),
        body.alias("body"),
    )
    events = spark.read.parquet(f"{sf001}/metric_events.parquet")
    catalog = spark.read.parquet(f"{sf001}/metric_catalog.parquet")
    assert reconcile_aggregates(replies, events, catalog, insights.DEFAULT_CONFIG).count() == 0
    first = replies.orderBy("response_id").limit(1).withColumn("body", F.regexp_replace("body", r"\[(\d+),", "[999999,"))
    altered = replies.join(first.select("response_id"), "response_id", "left_anti").unionByName(first)
    diffs = reconcile_aggregates(altered, events, catalog, insights.DEFAULT_CONFIG).collect()
    assert len(diffs) == 1 and diffs[0]["stored"] == 999999.0
