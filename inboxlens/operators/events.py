"""Event-table operators: copy removal, report-period filter, dimension filters.

Exported events can come twice (an exact copy) or be redelivered later. An event
is its ``event_id``; the copy that arrived first (earliest ``ingested_at``) is
the event. Removing copies is one aggregation keyed by ``event_id`` with a
map-side partial step, so exact copies collapse before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.dims import ID_DIMENSIONS, blank_if_null
from inboxlens.functions.timecols import instant

EVENT_COLUMNS = [
    "event_id",
    "metric_id",
    "profile_id",
    "occurred_at",
    "value",
    "message_id",
    "attributed_message_id",
    "attributed_flow_id",
    "flow_id",
    "bounce_type",
]


def first_copies(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the copy with the earliest ``ingested_at``.

    ``columns`` limits what is carried through the shuffle (``event_id`` and
    ``ingested_at`` are always used). Copies with the same ``ingested_at`` are
    equal, and the remaining fields break any tie deterministically.

    The copies of an event meet in one task after a shuffle on ``event_id`` and
    are ranked there; Spark keeps only the first row per event before and after
    the shuffle (a partial window group limit), so exact copies within a map
    task never cross the network.
    """
    wanted = columns if columns is not None else events.columns
    carried = [c for c in wanted if c not in ("event_id", "ingested_at")]
    order = [F.col("ingested_at").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in carried]]
    rank = F.row_number().over(Window.partitionBy("event_id").orderBy(*order))
    ranked = events.select("event_id", "ingested_at", *carried).withColumn("_copy", rank)
    return ranked.where(F.col("_copy") == 1).select(*wanted)


def first_copies_in_range(
    events: DataFrame, start: datetime, end: datetime, columns: list[str]
) -> DataFrame:
    """First copies of the events whose first copy occurred in ``[start, end)``.

    Equal to ``in_range(first_copies(events, columns), start, end)``, planned so
    that only a narrow pass touches every row:

    1. per ``event_id``, the ``occurred_at`` of the earliest copy (a hash
       aggregation over three fixed-width columns, with map-side partial
       aggregation);
    2. the wide columns are read with the period filter pushed into the scan,
       restricted to the events found in step 1, and the first copy is picked
       among them.

    An event whose first copy lies in the period keeps that copy after the
    filter, and it is still the earliest of the copies left, so step 2 picks the
    same row as removing copies over all times would.
    """
    first_at = events.groupBy("event_id").agg(F.min_by("occurred_at", "ingested_at").alias("_first_at"))
    in_period = in_range(first_at, start, end, "_first_at").select("event_id")
    carried = [c for c in columns if c not in ("event_id", "ingested_at")]
    candidates = in_range(events.select("event_id", "ingested_at", *carried), start, end)
    return first_copies(candidates.join(in_period, "event_id", "left_semi"), columns)


def first_copies_of_types(
    events: DataFrame,
    types: DataFrame,
    columns: list[str],
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """First copies of the events whose first copy has one of ``types``, joined with the columns of ``types``.

    ``types`` is keyed by ``metric_id``; other event types, and ids without a
    row in it, drop out. ``start`` and ``end`` limit the result to first copies
    that occurred in ``[start, end)``.

    As in :func:`first_copies_in_range`, a narrow pass decides each event. It
    carries three fixed-width columns: the id, the arrival, and the time, which
    is null for copies of other types. Only copies of the wanted types then
    cross the network with their wide columns.
    """
    wanted = types.select(F.col("metric_id").alias("_wanted")).distinct()
    narrow = events.select("event_id", "ingested_at", "occurred_at", "metric_id")
    marked = narrow.join(wanted, F.col("metric_id") == F.col("_wanted"), "left")
    time_if_wanted = F.when(F.col("_wanted").isNotNull(), F.col("occurred_at"))
    first_at = marked.groupBy("event_id").agg(F.min_by(time_if_wanted, "ingested_at").alias("_first_at"))
    found = first_at.where(F.col("_first_at").isNotNull())
    carried = [c for c in columns if c not in ("event_id", "ingested_at")]
    candidates = events.select("event_id", "ingested_at", *carried)
    if start is not None:
        found = in_range(found, start, end, "_first_at")
        candidates = in_range(candidates, start, end)
    candidates = candidates.join(wanted, F.col("metric_id") == F.col("_wanted"), "left_semi")
    first = first_copies(candidates.join(found.select("event_id"), "event_id", "left_semi"), columns)
    return first.join(types, "metric_id")


def first_copies_where(events: DataFrame, wanted: Column, columns: list[str]) -> DataFrame:
    """First copies for which ``wanted`` is true; like :func:`first_copies_of_types` for any condition on a row."""
    holds = F.coalesce(wanted, F.lit(False))
    first = events.groupBy("event_id").agg(F.min_by(holds, "ingested_at").alias("_wanted"))
    found = first.where("_wanted").select("event_id")
    carried = [c for c in columns if c not in ("event_id", "ingested_at")]
    candidates = events.where(wanted).select("event_id", "ingested_at", *carried)
    return first_copies(candidates.join(found, "event_id", "left_semi"), columns)


def newest_first_copies(events: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """The ``n`` first copies that occurred last; of equal times those with the greater ``event_id``.

    They are found from ids and times alone; their ``n`` ids then select the rows to read in full.
    """
    first_at = events.groupBy("event_id").agg(F.min_by("occurred_at", "ingested_at").alias("_first_at"))
    newest = first_at.orderBy(F.desc("_first_at"), F.desc("event_id")).limit(n).select("event_id")
    carried = [c for c in columns if c not in ("event_id", "ingested_at")]
    rows = events.select("event_id", "ingested_at", *carried).join(F.broadcast(newest), "event_id", "left_semi")
    return first_copies(rows, columns)


def in_range(df: DataFrame, start: datetime, end: datetime, column: str = "occurred_at") -> DataFrame:
    """Rows with ``start <= column < end`` (half open: an event exactly at ``end`` is left out)."""
    c = F.col(column)
    return df.where((c >= instant(start)) & (c < instant(end)))


def with_blank_dimensions(df: DataFrame, columns: list[str] = ID_DIMENSIONS) -> DataFrame:
    """Null id dimensions become ``''``, so null and blank both mean "none"."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: blank_if_null(c) for c in present})


def attributed(df: DataFrame) -> DataFrame:
    """Events credited to a message (``attributed_message_id`` neither null nor ``''``)."""
    return df.where(blank_if_null("attributed_message_id") != F.lit(""))


def dedup_events(events: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """First copies of every event, all times, with the declared event columns."""
    return first_copies(events.select("ingested_at", *columns), columns)
