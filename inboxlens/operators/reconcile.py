"""Reconciliation of stored service aggregates with cells recomputed from raw events.

Every number of a stored aggregate reply names a cell: the reply's metric id,
its series' dimension values (in the order of the request's ``by`` list) and a
month. The same cells are recomputed from the events of the report period and
each stored number is compared with its recomputed value (0 for a cell without
events). Disagreements are listed with both values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.operators.aggregate import cells, report_events
from inboxlens.operators.documents import scan_aggregate_series
from inboxlens.schemas import AGGREGATE_REQUEST

# Grouping names of the service's aggregate requests and the event columns they stand for.
SERVICE_DIMENSIONS = {
    "$message": "message_id",
    "$attributed_message": "attributed_message_id",
    "$attributed_flow": "attributed_flow_id",
    "$flow": "flow_id",
    "Bounce Type": "bounce_type",
}
# Measurement names of the service and the cell columns they stand for.
SERVICE_MEASURES = {"count": "n", "unique": "people", "sum_value": "total"}

TOLERANCE = 0.005


def _cells_by_shape(prepared: DataFrame, shapes: list[list[str]]) -> DataFrame:
    """Cells for every request shape in one aggregation, in long form.

    Each event is expanded once per shape into ``(by_key, dimensions)`` (the
    way grouping sets expand rows), so all shapes share one scan, one copy
    removal and one two-step cell aggregation.
    """
    per_shape = F.array(
        *[
            F.struct(
                F.lit("|".join(by)).alias("by_key"),
                (F.array(*[F.col(b) for b in by]) if by else F.array().cast("array<string>")).alias("dimensions"),
            )
            for by in shapes
        ]
    )
    expanded = prepared.select(
        "metric_id", "month", "profile_id", "value", F.explode(per_shape).alias("shape")
    ).select("metric_id", "month", "profile_id", "value", "shape.by_key", "shape.dimensions")
    c = cells(expanded, ["by_key", "dimensions"], keys=["metric_id"])
    measures = F.array(
        *[
            F.struct(F.lit(k).alias("measurement"), F.col(v).cast("double").alias("recomputed"))
            for k, v in SERVICE_MEASURES.items()
        ]
    )
    return c.select("metric_id", "by_key", "dimensions", "month", F.explode(measures).alias("m")).select(
        "metric_id", "by_key", "dimensions", "month", "m.measurement", "m.recomputed"
    )


def reconcile_aggregates(
    responses: DataFrame, events: DataFrame, catalog: DataFrame, config: ReportConfig
) -> DataFrame:
    """Stored numbers that differ from the recomputed cell by more than ``TOLERANCE``."""
    request_by = F.from_json("request", AGGREGATE_REQUEST).getField("by")
    mapping = F.create_map(*[x for k, v in SERVICE_DIMENSIONS.items() for x in (F.lit(k), F.lit(v))])
    by_cols = F.transform(request_by, lambda b: F.coalesce(F.element_at(mapping, b), F.lit("?")))
    shapes = responses.select("response_id", F.array_join(by_cols, "|").alias("by_key"))
    stored = scan_aggregate_series(responses).join(shapes, "response_id", "inner")
    known = list(SERVICE_DIMENSIONS.values())
    # One prepared event set serves every request shape.
    prepared = report_events(events, catalog, config, None, known)
    # The request shapes in use are few (subsets of five dimensions); each is recomputed once.
    keys = [r["by_key"] for r in shapes.select("by_key").distinct().collect()]
    wanted = [[b for b in k.split("|") if b] for k in keys]
    wanted = [by for by in wanted if all(b in known for b in by)]
    if wanted:
        recomputed = _cells_by_shape(prepared, wanted)
        joined = stored.join(recomputed, ["metric_id", "by_key", "dimensions", "month", "measurement"], "left")
    else:
        joined = stored.withColumn("recomputed", F.lit(None).cast("double"))
    value = F.coalesce(F.col("recomputed"), F.lit(0.0))
    diff = F.coalesce(F.col("value"), F.lit(0.0)) - value
    return joined.where(F.abs(diff) > F.lit(TOLERANCE)).select(
        "response_id",
        "metric_id",
        "series_index",
        "dimensions",
        "measurement",
        "month",
        F.col("value").alias("stored"),
        value.alias("recomputed"),
        diff.alias("difference"),
    )
