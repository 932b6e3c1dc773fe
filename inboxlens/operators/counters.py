"""The sixteen campaign counters of the daily report.

Event counters come from one pass over the events: every event of the nine
email and order types is placed in its cell, where each type is grouped by the
one dimension that matters for it (message for emails, bounce type for bounces,
attributed message for site activity, attributed message and flow for orders).
The cells are then folded into one row with conditional sums. Profile counters
(unsubscribed, subscribers, new subscribers) come from the profile, segment and
membership tables. The parts are combined by a union and one global aggregate,
so the whole counter row is a single lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.operators.aggregate import approx_cells, cells, report_events
from inboxlens.functions.consent import parse_consent_time
from inboxlens.functions.timecols import instant
from inboxlens.operators.audience import CONSENT_FIELDS, named_segments, profile_state, segment_memberships
from inboxlens.operators.catalog import catalog_gates
from inboxlens.schemas import COUNTERS, MONEY

EVENT_COUNTERS = [
    "delivered",
    "delivered_unique",
    "dropped",
    "spam",
    "opened",
    "clicked",
    "bounced",
    "viewed_product",
    "active_on_site",
    "attributed_revenue",
    "attributed_buyers",
    "total_orders",
    "total_revenue",
]
COUNTER_NAMES = [f.name for f in COUNTERS.fields]
MONEY_COUNTERS = {"total_revenue", "attributed_revenue"}

# The event type (a field of the configured names) that each event counter is computed from.
COUNTED_TYPES = {
    "delivered": "received",
    "delivered_unique": "received",
    "dropped": "dropped",
    "spam": "spam",
    "opened": "opened",
    "clicked": "clicked",
    "bounced": "bounced",
    "viewed_product": "viewed_product",
    "active_on_site": "active_on_site",
    "attributed_revenue": "placed_order",
    "attributed_buyers": "placed_order",
    "total_orders": "placed_order",
    "total_revenue": "placed_order",
}
CELL_DIMENSIONS = ["message_id", "attributed_message_id", "attributed_flow_id", "bounce_type"]


def counted_events(
    events: DataFrame,
    catalog: DataFrame,
    config: ReportConfig,
    deduplicated: bool = False,
    names: list[str] | None = None,
) -> DataFrame:
    """The period's events of the nine types (or those in ``names``) with the dimensions that their counters use.

    Output: ``metric_id, name, dim1, dim2, month, profile_id, value``.
    """
    nm = config.names
    names = nm.event_counter_names() if names is None else names
    ev = report_events(events, catalog, config, names, CELL_DIMENSIONS, deduplicated)
    first_dimensions = {
        "message_id": [nm.received, nm.opened, nm.clicked],
        "bounce_type": [nm.bounced],
        "attributed_message_id": [nm.viewed_product, nm.active_on_site, nm.placed_order],
    }
    # Only dimensions of the wanted types appear, so the scan reads no other columns.
    dim1 = F.lit("")
    for column, types in first_dimensions.items():
        if set(types) & set(names):
            dim1 = F.when(F.col("name").isin(types), F.col(column)).otherwise(dim1)
    dim2 = F.lit("")
    if nm.placed_order in names:
        dim2 = F.when(F.col("name") == nm.placed_order, F.col("attributed_flow_id")).otherwise(dim2)
    shaped = ev.select("metric_id", "name", dim1.alias("dim1"), dim2.alias("dim2"), "month", "profile_id", "value")
    return shaped.where(~(F.col("name").isin(nm.viewed_product, nm.active_on_site) & (F.col("dim1") == "")))


def counter_cells(
    events: DataFrame,
    catalog: DataFrame,
    config: ReportConfig,
    deduplicated: bool = False,
    approximate: bool = False,
    names: list[str] | None = None,
) -> DataFrame:
    """Cells of the nine event types (or those in ``names``), each grouped by the dimensions its counters use.

    Output: ``metric_id, name, dim1, dim2, month, n, people, total``. With
    ``approximate=True`` ``people`` is a HyperLogLog++ estimate computed in one
    aggregation step.
    """
    shaped = counted_events(events, catalog, config, deduplicated, names)
    if approximate:
        return approx_cells(shaped, ["dim1", "dim2"])
    return cells(shaped, ["dim1", "dim2"])


def _focus(config: ReportConfig) -> Column:
    if config.focus_message_id is None:
        return F.lit(True)
    return F.col("dim1") == F.lit(config.focus_message_id)


def fold_cells(cell_df: DataFrame, config: ReportConfig, by: list[str] | None = None) -> DataFrame:
    """The thirteen event counters from counter cells: one row, or one row per ``by`` group."""
    nm = config.names
    name = F.col("name")
    attributed = F.col("dim1") != F.lit("")

    def total(cond: Column, measure: str) -> Column:
        return F.sum(F.when(cond, F.col(measure)))

    exprs = {
        "delivered": total((name == nm.received) & _focus(config), "n"),
        "delivered_unique": total(name == nm.received, "people"),
        "dropped": total(name == nm.dropped, "n"),
        "spam": total(name == nm.spam, "n"),
        "opened": total((name == nm.opened) & _focus(config), "people"),
        "clicked": total(name == nm.clicked, "people"),
        "bounced": total(name == nm.bounced, "people"),
        "viewed_product": total(name == nm.viewed_product, "people"),
        "active_on_site": total(name == nm.active_on_site, "people"),
        "attributed_revenue": total((name == nm.placed_order) & attributed, "total"),
        "attributed_buyers": total((name == nm.placed_order) & attributed, "people"),
        "total_orders": total(name == nm.placed_order, "n"),
        "total_revenue": total(name == nm.placed_order, "total"),
    }
    aggs = [e.alias(k) for k, e in exprs.items()]
    return cell_df.groupBy(*by).agg(*aggs) if by else cell_df.agg(*aggs)


def profile_counter_parts(
    catalog: DataFrame,
    profiles: DataFrame,
    segments: DataFrame,
    members: DataFrame,
    config: ReportConfig,
    with_cutoff: bool = True,
) -> list[DataFrame]:
    """One-row-or-less parts of the profile counters and of the two catalog gates.

    ``with_cutoff=False`` leaves out the members subscribed before the cutoff,
    for callers that count them per day themselves.
    """
    nm = config.names
    subs = segment_sizes_total(segments, config)
    gates = catalog_gates(catalog, {"_has_unsub": nm.unsubscribed, "_has_sub": nm.subscribed})
    people = person_counters(profiles, members, segments, config, with_cutoff)
    return [people, subs, gates]


def segment_sizes_total(segments: DataFrame, config: ReportConfig) -> DataFrame:
    """One row: the summed stored sizes of the segments with the report's segment name."""
    named = named_segments(segments, config.segment_name)
    return named.agg(F.sum(F.coalesce("profile_count", F.lit(0))).alias("subscribers"))


def person_counters(
    profiles: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    config: ReportConfig,
    with_cutoff: bool = True,
) -> DataFrame:
    """One row: currently unsubscribed people and named-segment members subscribed before the cutoff.

    Both come from one pass over the people's current state. Each person's
    number of memberships in the named segments is joined to the state on
    ``profile_id``; both sides are already grouped by ``profile_id``, so the join
    needs no further shuffle. Members without a profiles row do not count.
    """
    state = profile_state(profiles, CONSENT_FIELDS)
    unsub = F.count(F.when(F.col("consent") == "UNSUBSCRIBED", 1)).alias("unsubscribed")
    if not with_cutoff:
        return state.agg(unsub)
    named = segment_memberships(members, segments, config.segment_name)
    per_person = named.groupBy("profile_id").agg(F.count(F.lit(1)).alias("_named"))
    consent_at = parse_consent_time(F.col("consent_timestamp"), config.report_tz)
    early = F.col("has_marketing") & (F.col("consent") == "SUBSCRIBED") & (consent_at < instant(config.cutoff))
    joined = state.join(per_person, "profile_id", "left")
    return joined.agg(
        unsub,
        F.coalesce(F.sum(F.when(early, F.col("_named"))), F.lit(0)).alias("subscribers_before_cutoff"),
    )


def combine_counters(parts: list[DataFrame]) -> DataFrame:
    """Union the parts and fold them into the counter row with gates applied."""
    cols = [
        *EVENT_COUNTERS,
        "unsubscribed",
        "subscribers",
        "subscribers_before_cutoff",
        "_has_unsub",
        "_has_sub",
    ]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p, allowMissingColumns=True)
    for c in cols:
        if c not in unioned.columns:
            unioned = unioned.withColumn(c, F.lit(None).cast("long"))
    zero = F.lit(0)
    folded = unioned.agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in cols if not c.startswith("_")],
        F.coalesce(F.max("_has_unsub"), zero).alias("_has_unsub"),
        F.coalesce(F.max("_has_sub"), zero).alias("_has_sub"),
    )
    has_unsub = F.col("_has_unsub") > 0
    has_sub = F.col("_has_sub") > 0
    derived = {
        "unsubscribed": F.when(has_unsub, F.col("unsubscribed")).otherwise(zero),
        "subscribers": F.when(has_sub, F.col("subscribers")).otherwise(zero),
        "subscribers_before_cutoff": F.when(has_sub, F.col("subscribers_before_cutoff")).otherwise(zero),
    }
    folded = folded.withColumns(derived).withColumn(
        "new_subscribers", F.col("subscribers") - F.col("subscribers_before_cutoff")
    )
    out = [
        F.col(f.name).cast(MONEY if f.name in MONEY_COUNTERS else "long").alias(f.name) for f in COUNTERS.fields
    ]
    return folded.select(*out, F.col("subscribers_before_cutoff").cast("long"), has_sub.alias("list_gate"))


def _some_counters(
    events: DataFrame,
    catalog: DataFrame,
    profiles: DataFrame,
    segments: DataFrame,
    members: DataFrame,
    config: ReportConfig,
    deduplicated: bool,
    wanted: set[str],
) -> DataFrame:
    """The counter row built from the parts that ``wanted`` needs."""
    nm = config.names
    parts = []
    types = sorted({getattr(nm, COUNTED_TYPES[c]) for c in wanted if c in COUNTED_TYPES})
    if types:
        parts.append(fold_cells(counter_cells(events, catalog, config, deduplicated=deduplicated, names=types), config))
    with_cutoff = bool(wanted & {"subscribers_before_cutoff", "new_subscribers"})
    if with_cutoff or "unsubscribed" in wanted:
        parts.append(person_counters(profiles, members, segments, config, with_cutoff))
    if wanted & {"subscribers", "new_subscribers"}:
        parts.append(segment_sizes_total(segments, config))
    if wanted - set(COUNTED_TYPES):
        parts.append(catalog_gates(catalog, {"_has_unsub": nm.unsubscribed, "_has_sub": nm.subscribed}))
    return combine_counters(parts)


def counter_row(
    events: DataFrame,
    catalog: DataFrame,
    profiles: DataFrame,
    segments: DataFrame,
    members: DataFrame,
    config: ReportConfig,
    with_cutoff: bool = True,
    approximate: bool = False,
    deduplicated: bool = False,
    wanted: list[str] | None = None,
) -> DataFrame:
    """All counters in one row.

    Besides the sixteen report counters the row holds ``subscribers_before_cutoff``
    and ``list_gate`` (whether the catalog names the list-subscription type, without
    which the subscriber counters are 0). ``deduplicated=True`` takes the clean
    event table (first copies of known types, partitioned by month) instead of
    the raw export, which skips copy removal and reads only the period's months.
    ``wanted`` names the counters that the caller uses: only their tables and event
    types are read, and the other columns hold 0.
    """
    if wanted is not None:
        return _some_counters(events, catalog, profiles, segments, members, config, deduplicated, set(wanted))
    cell_df = counter_cells(events, catalog, config, deduplicated=deduplicated, approximate=approximate)
    event_part = fold_cells(cell_df, config)
    parts = [event_part, *profile_counter_parts(catalog, profiles, segments, members, config, with_cutoff)]
    return combine_counters(parts)


def counter_summary(
    events: DataFrame,
    catalog: DataFrame,
    profiles: DataFrame,
    segments: DataFrame,
    members: DataFrame,
    config: ReportConfig,
) -> DataFrame:
    """The sixteen report counters as one row, in the declared order."""
    return counter_row(events, catalog, profiles, segments, members, config).select(*COUNTER_NAMES)
