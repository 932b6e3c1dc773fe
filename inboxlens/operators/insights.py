"""Campaign analyses beyond the daily report: per message, flow, month, person and domain.

Distinct people are always counted in two hash-aggregate steps (first keyed by
the group and the person, then by the group), so a person or message holding
a large share of the events never lands in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.functions.rates import rate, ratio
from inboxlens.functions.timecols import instant, month_start
from inboxlens.operators.aggregate import cells, money, report_events
from inboxlens.operators.audience import profile_state
from inboxlens.operators.catalog import name_lookup
from inboxlens.operators.counters import counter_cells, fold_cells
from inboxlens.operators.events import first_copies_in_range
from inboxlens.schemas import MONEY


def _count_when(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_when(cond, column: str) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col(column))), F.lit(0).cast("long"))


def message_performance(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per message and month: deliveries, distinct openers, clickers and bouncers, open and click rate.

    The first aggregation keys each person within (message, month, type id);
    the second folds those rows per (message, month), so counting a type's
    rows gives the sum of its per-cell distinct people without a third shuffle.
    """
    nm = config.names
    names = [nm.received, nm.opened, nm.clicked, nm.bounced]
    ev = report_events(events, catalog, config, names, ["message_id"]).where(F.col("message_id") != "")
    per_person = ev.groupBy("message_id", "month", "name", "metric_id", "profile_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    name = F.col("name")
    known = F.col("profile_id").isNotNull()
    per = per_person.groupBy("message_id", "month").agg(
        _sum_when(name == nm.received, "n").alias("delivered"),
        _count_when((name == nm.opened) & known).alias("openers"),
        _count_when((name == nm.clicked) & known).alias("clickers"),
        _count_when((name == nm.bounced) & known).alias("bouncers"),
    )
    return per.withColumns(
        {
            "open_rate": rate(F.col("openers"), F.col("delivered")),
            "click_rate": rate(F.col("clickers"), F.col("delivered")),
        }
    )


def flow_revenue(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per attributed flow: attributed orders, distinct buyers, revenue and average order value."""
    nm = config.names
    dims = ["attributed_message_id", "attributed_flow_id"]
    orders = report_events(events, catalog, config, [nm.placed_order], dims).where(F.col("attributed_message_id") != "")
    per_buyer = orders.groupBy("attributed_flow_id", "profile_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(money(F.col("value"))).alias("revenue")
    )
    per_flow = per_buyer.groupBy("attributed_flow_id").agg(
        F.sum("orders").alias("orders"),
        F.count("profile_id").alias("buyers"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    return per_flow.withColumn("average_order_value", ratio(F.col("revenue"), F.col("orders")))


def monthly_kpis(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per report month (also months without events): counters and rates within that month."""
    folded = fold_cells(counter_cells(events, catalog, config), config, by=["month"])
    months = folded.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in config.months()])).alias("month"))
    cols = ["delivered", "opened", "clicked", "total_orders"]
    joined = months.join(folded, "month", "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in cols}
    zeros["total_revenue"] = F.coalesce(F.col("total_revenue"), F.lit(0).cast(MONEY)).cast(MONEY)
    shaped = joined.withColumns(zeros)
    return shaped.select(
        "month",
        *cols,
        "total_revenue",
        rate(F.col("opened"), F.col("delivered")).alias("open_rate"),
        rate(F.col("clicked"), F.col("delivered")).alias("click_rate"),
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("average_order_value"),
    )


def bounce_breakdown(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per month and bounce type (as stored, null as ''): bounce events and distinct bounced people."""
    ev = report_events(events, catalog, config, [config.names.bounced], ["bounce_type"])
    c = cells(ev, ["bounce_type"], keys=[])
    return c.select("month", "bounce_type", F.col("n").alias("events"), "people")


def email_funnel(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per message over the period: distinct recipients, openers, clickers and attributed buyers."""
    nm = config.names
    names = [nm.received, nm.opened, nm.clicked, nm.placed_order]
    ev = report_events(events, catalog, config, names, ["message_id", "attributed_message_id"])
    message = F.when(F.col("name") == nm.placed_order, F.col("attributed_message_id")).otherwise(F.col("message_id"))
    stage = (
        F.when(F.col("name") == nm.received, F.lit("received"))
        .when(F.col("name") == nm.opened, F.lit("opened"))
        .when(F.col("name") == nm.clicked, F.lit("clicked"))
        .otherwise(F.lit("buyers"))
    )
    people = (
        ev.where(F.col("profile_id").isNotNull())
        .select(message.alias("message_id"), stage.alias("stage"), "profile_id")
        .where(F.col("message_id") != "")
        .groupBy("message_id", "stage", "profile_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    st = F.col("stage")
    return people.groupBy("message_id").agg(
        _count_when(st == "received").alias("received"),
        _count_when(st == "opened").alias("opened"),
        _count_when(st == "clicked").alias("clicked"),
        _count_when(st == "buyers").alias("buyers"),
    )


def profile_engagement(events: DataFrame, catalog: DataFrame, config: ReportConfig) -> DataFrame:
    """Per person with events in the period: emails received, opened, clicked, orders, revenue, last event."""
    nm = config.names
    cols = ["event_id", "metric_id", "profile_id", "occurred_at", "value"]
    ranged = first_copies_in_range(events, config.start, config.end, cols).where(F.col("profile_id").isNotNull())
    lookup = name_lookup(catalog, [nm.received, nm.opened, nm.clicked, nm.placed_order])
    named = ranged.join(lookup, "metric_id", "left")
    name = F.col("name")
    is_order = name == nm.placed_order
    return named.groupBy("profile_id").agg(
        _count_when(name == nm.received).alias("received"),
        _count_when(name == nm.opened).alias("opened"),
        _count_when(name == nm.clicked).alias("clicked"),
        _count_when(is_order).alias("orders"),
        F.coalesce(F.sum(F.when(is_order, money(F.col("value")))), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
        F.max("occurred_at").alias("last_event_at"),
    )


def email_domain(email: F.Column) -> F.Column:
    """Text after the last '@', trimmed and lower-cased; null without an '@'."""
    return F.when(email.contains("@"), F.lower(F.trim(F.substring_index(email, "@", -1))))


def domain_deliverability(events: DataFrame, catalog: DataFrame, profiles: DataFrame, config: ReportConfig) -> DataFrame:
    """Per recipient email domain: delivered and bounced emails and the bounced share.

    Events are first counted per person, so the join to the profiles sees one row
    per person and type, however many events a single inbox receives.
    """
    nm = config.names
    ev = report_events(events, catalog, config, [nm.received, nm.bounced], [])
    per_person = ev.groupBy("profile_id").agg(
        _count_when(F.col("name") == nm.received).alias("delivered"),
        _count_when(F.col("name") == nm.bounced).alias("bounced"),
    )
    state = profile_state(profiles, ["email"]).select("profile_id", email_domain(F.col("email")).alias("domain"))
    joined = per_person.join(state, "profile_id", "left")
    per_domain = joined.groupBy("domain").agg(
        F.sum("delivered").alias("delivered"), F.sum("bounced").alias("bounced")
    )
    return per_domain.withColumn(
        "bounce_share", rate(F.col("bounced"), F.col("delivered") + F.col("bounced"))
    )


def arrivals(events: DataFrame) -> DataFrame:
    """One row per event: ``occurred_at`` of its first copy and its arrival (earliest ``ingested_at``)."""
    return events.groupBy("event_id").agg(
        F.min_by("occurred_at", "ingested_at").alias("occurred_at"), F.min("ingested_at").alias("arrived_at")
    )


def late_event_audit(events: DataFrame) -> DataFrame:
    """Per UTC month of occurrence: events, events arriving after the month closed, longest lag."""
    a = arrivals(events.select("event_id", "ingested_at", "occurred_at")).withColumn(
        "month", month_start(F.col("occurred_at"))
    )
    next_month = F.add_months(F.col("month"), 1)
    month_end = F.timestamp_micros(F.unix_date(next_month).cast("long") * F.lit(86_400_000_000))
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros("occurred_at")) / F.lit(1_000_000)).cast("long")
    return a.groupBy("month").agg(
        F.count(F.lit(1)).alias("events"),
        _count_when(F.col("arrived_at") >= month_end).alias("late"),
        F.max(lag).alias("max_lag_seconds"),
    )


def late_month_recompute(events: DataFrame, last_run: datetime) -> DataFrame:
    """UTC months holding events that arrived after ``last_run``: these months' cells are stale."""
    a = arrivals(events.select("event_id", "ingested_at", "occurred_at"))
    fresh = a.where(F.col("arrived_at") > instant(last_run))
    return fresh.groupBy(month_start(F.col("occurred_at")).alias("month")).agg(F.count(F.lit(1)).alias("arrived"))


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Per event type id: stored rows, distinct events, exact repeats and redeliveries.

    Rows are compared by a digest, so their long properties stay out of the shuffle.
    """
    text = [F.col(c).cast("string") for c in events.columns]
    # The length before each value keeps neighbouring values apart; a null has none.
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    rows = events.select("metric_id", "event_id", F.unhex(F.sha2(F.concat(*parts), 256)).alias("_digest"))
    distinct_rows = rows.groupBy("metric_id", "event_id", "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    per_event = distinct_rows.groupBy("metric_id", "event_id").agg(
        F.sum("_copies").alias("_stored"), F.count(F.lit(1)).alias("_variants")
    )
    per_type = per_event.groupBy("metric_id").agg(
        F.sum("_stored").alias("stored_rows"),
        F.count(F.lit(1)).alias("events"),
        F.sum("_variants").alias("distinct_rows"),
    )
    return per_type.select(
        "metric_id",
        "stored_rows",
        "events",
        (F.col("stored_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("events")).alias("redeliveries"),
    )
