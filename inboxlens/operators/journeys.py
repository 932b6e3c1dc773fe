"""What people did after an email: credited conversions, visits of the site, and the effect of many emails.

All need each person's events in order of time. A seed inbox can hold a large
share of all events, so a person is never put in order in one task: events are
ordered within one person's *hour*, and only one small summary row for each of
those hours is then put in order for the whole person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.config import MetricNames
from inboxlens.functions.dims import blank_if_null
from inboxlens.functions.rates import rate
from inboxlens.operators.aggregate import money
from inboxlens.operators.catalog import type_flags
from inboxlens.operators.events import first_copies_of_types
from inboxlens.schemas import MONEY
from inboxlens.sources.versioned import written_once

MICROS_PER_HOUR = 3_600_000_000


def _hour() -> Column:
    return F.floor(F.unix_micros("occurred_at") / F.lit(MICROS_PER_HOUR))


def attribute_conversions(
    events: DataFrame, catalog: DataFrame, window_days: float = 5, names: MetricNames = MetricNames()
) -> DataFrame:
    """Every order, product view and site visit with the email its person last opened or clicked.

    The credited touch is the latest opened or clicked email at or before the
    conversion and at most ``window_days`` times 24 hours earlier; of touches at
    the same time the one with the greatest ``event_id``. Emails without a
    message id are no touches. Attribution stored with the events plays no part.

    The latest touch up to a conversion lies in the same hour, or is the latest
    one of the person's earlier hours. The second is found from one row for each
    hour and joins the events of the hour as one more touch.
    """
    flags = type_flags(
        catalog,
        {
            "is_conversion": [names.placed_order, names.viewed_product, names.active_on_site],
            "is_touch": [names.opened, names.clicked],
        },
    )
    columns = ["event_id", "metric_id", "profile_id", "occurred_at", "value", "message_id", "flow_id"]
    found = first_copies_of_types(events, flags, columns)
    touch = F.when(
        F.col("is_touch") & (blank_if_null("message_id") != "") & F.col("profile_id").isNotNull(),
        F.struct("occurred_at", "event_id", "message_id", "flow_id"),
    )
    # An event without a person is an hour of its own.
    apart = F.when(F.col("profile_id").isNull(), F.col("event_id"))
    marked = found.select(
        "profile_id", _hour().alias("hour"), apart.alias("apart"), "occurred_at", touch.alias("touch"), "is_conversion",
        F.struct("event_id", "metric_id", "value").alias("event"),
    ).where(F.col("is_conversion") | F.col("touch").isNotNull())
    marked = written_once(marked, "conversions-and-touches")

    hours = marked.where("profile_id is not null").groupBy("profile_id", "hour").agg(F.max("touch").alias("touch"))
    earlier = Window.partitionBy("profile_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("touch", F.max("touch").over(earlier)).where(F.col("touch").isNotNull())
    carried = carried.withColumns({"occurred_at": F.col("touch.occurred_at"), "is_conversion": F.lit(False)})

    # The frame ends with all events of the same time, so an email opened at that very time counts.
    so_far = Window.partitionBy("profile_id", "hour", "apart").orderBy("occurred_at")
    both = marked.unionByName(carried, allowMissingColumns=True)
    credited = both.withColumn("last", F.max("touch").over(so_far)).where("is_conversion")
    age = F.unix_micros("occurred_at") - F.unix_micros("last.occurred_at")
    last = F.when(age <= F.lit(round(window_days * 24 * MICROS_PER_HOUR)), F.col("last"))
    return credited.withColumn("last", last).select(
        "event.event_id",
        "event.metric_id",
        "profile_id",
        "occurred_at",
        "event.value",
        F.col("last.event_id").alias("touch_event_id"),
        F.coalesce("last.message_id", F.lit("")).alias("attributed_message_id"),
        F.coalesce("last.flow_id", F.lit("")).alias("attributed_flow_id"),
    )


def site_sessions(
    events: DataFrame, catalog: DataFrame, gap_minutes: float = 30, names: MetricNames = MetricNames()
) -> DataFrame:
    """Visits: each person's site events that follow one another within ``gap_minutes``.

    ``message_id`` is the message credited with the visit's earliest attributed
    event. Visits are built within each hour first, and those pieces are then
    joined across hours, so a person's last step holds at most as many rows as
    there are hours and gaps in the period.
    """
    flags = type_flags(
        catalog,
        {
            "is_site": [names.active_on_site, names.viewed_product, names.placed_order],
            "is_view": [names.viewed_product],
            "is_order": [names.placed_order],
        },
    )
    columns = ["event_id", "metric_id", "profile_id", "occurred_at", "value", "attributed_message_id"]
    found = first_copies_of_types(events, flags, columns).where("profile_id is not null").withColumn("hour", _hour())
    gap = F.lit(round(gap_minutes * 60_000_000))
    micros = F.unix_micros("occurred_at")
    in_hour = Window.partitionBy("profile_id", "hour").orderBy("occurred_at")
    starts = F.coalesce((micros - F.lag(micros).over(in_hour) > gap).cast("int"), F.lit(0))
    numbered = found.withColumn("starts", starts).withColumn("piece", F.sum("starts").over(in_hour))
    email = F.when(
        blank_if_null("attributed_message_id") != "", F.struct("occurred_at", "event_id", "attributed_message_id")
    )
    pieces = numbered.groupBy("profile_id", "hour", "piece").agg(
        F.min("occurred_at").alias("started_at"),
        F.max("occurred_at").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("is_view").alias("product_views"),
        F.count_if("is_order").alias("orders"),
        F.sum(F.when(F.col("is_order"), money(F.col("value")))).alias("revenue"),
        F.min(email).alias("email"),
    )
    in_order = Window.partitionBy("profile_id").orderBy("started_at")
    since = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    joined = pieces.withColumn("starts", F.coalesce((since > gap).cast("int"), F.lit(0)))
    joined = joined.withColumn("visit", F.sum("starts").over(in_order))
    total = [F.sum(c).alias(c) for c in ("events", "product_views", "orders")]
    visits = joined.groupBy("profile_id", "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *total,
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.min("email").getField("attributed_message_id"), F.lit("")).alias("message_id"),
    )
    return visits.drop("visit")


def email_frequency_effect(events: DataFrame, catalog: DataFrame, names: MetricNames = MetricNames()) -> DataFrame:
    """Open and opt-out rates of deliveries by how many emails the person got in the week up to each.

    The emails of the last 168 hours are those of the full hours between, which
    come from one number for each hour, those of the delivery's own hour up to it,
    and those of the hour a week earlier that came later in that hour.
    """
    flags = type_flags(
        catalog, {"is_delivery": [names.received], "is_open": [names.opened], "is_out": [names.unsubscribed]}
    )
    columns = ["event_id", "metric_id", "profile_id", "occurred_at", "message_id"]
    found = first_copies_of_types(events, flags, columns).where("profile_id is not null")
    found = written_once(found.drop("event_id", "metric_id"), "emails-and-reactions")
    moment = F.unix_micros("occurred_at").alias("moment")
    sent = found.where("is_delivery").select("profile_id", "message_id", _hour().alias("hour"), moment, F.lit(1).alias("new"))
    week = 168
    past = sent.select(
        "profile_id",
        (F.col("hour") + week).alias("hour"),
        (F.col("moment") + week * MICROS_PER_HOUR).alias("moment"),
        F.lit(0).alias("new"),
    )
    in_hour = Window.partitionBy("profile_id", "hour")
    so_far = in_hour.orderBy("moment")
    both = sent.unionByName(past, allowMissingColumns=True)
    near = F.sum("new").over(so_far) + F.sum(1 - F.col("new")).over(in_hour) - F.sum(1 - F.col("new")).over(so_far)
    counted = both.withColumn("near", near).where("new = 1")

    full_hours = Window.partitionBy("profile_id").orderBy("hour").rangeBetween(1 - week, -1)
    hours = sent.groupBy("profile_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    hours = hours.select("profile_id", "hour", F.coalesce(F.sum("n").over(full_hours), F.lit(0)).alias("between"))
    reactions = (
        found.where((F.col("is_open") | F.col("is_out")) & (F.col("message_id") != ""))
        .groupBy("profile_id", "message_id")
        .agg(F.max(F.when(F.col("is_open"), moment)).alias("open"), F.max(F.when(F.col("is_out"), moment)).alias("out"))
    )
    judged = counted.join(hours, ["profile_id", "hour"]).join(reactions, ["profile_id", "message_id"], "left")
    per_number = judged.groupBy((F.col("near") + F.col("between")).alias("emails_in_week")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("open") >= F.col("moment")).alias("opened"),
        F.count_if(F.col("out") >= F.col("moment")).alias("opted_out"),
    )
    return per_number.withColumns(
        {
            "open_rate": rate(F.col("opened"), F.col("deliveries")),
            "opt_out_rate": rate(F.col("opted_out"), F.col("deliveries")),
        }
    )
