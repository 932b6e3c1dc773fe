"""Jobs about people: addresses that must not be mailed, deleted people, and buyers by first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.config import MetricNames
from inboxlens.functions.rates import ratio
from inboxlens.functions.timecols import month_start
from inboxlens.operators.aggregate import money
from inboxlens.operators.audience import profile_state
from inboxlens.operators.catalog import type_flags
from inboxlens.operators.events import first_copies_of_types
from inboxlens.schemas import METRIC_EVENTS, MONEY
from inboxlens.sources.versioned import VersionedTable, written_once

OPTED_OUT = ["UNSUBSCRIBED", "SUPPRESSED"]


def suppression_list(
    events: DataFrame, catalog: DataFrame, profiles: DataFrame, names: MetricNames = MetricNames()
) -> DataFrame:
    """Addresses with a reason not to mail them: opted out, a hard bounce, or a spam complaint.

    An address is a person's current email in lower case without outer spaces.
    Several people can share it; a reason of any of them holds for the address.
    """
    flags = type_flags(catalog, {"is_bounce": [names.bounced], "is_spam": [names.spam]})
    columns = ["event_id", "metric_id", "profile_id", "occurred_at", "bounce_type"]
    hard = F.col("is_bounce") & (F.lower("bounce_type") == "hard")
    found = first_copies_of_types(events, flags, columns).where("profile_id is not null")
    reasons = found.groupBy("profile_id").agg(
        F.max(F.coalesce(hard, F.lit(False))).alias("hard_bounced"), F.max("is_spam").alias("complained")
    )
    people = profile_state(profiles, ["email", "consent"]).withColumn("address", F.lower(F.trim("email")))
    joined = people.where(F.col("address") != "").join(reasons, "profile_id", "left")
    either = lambda c: F.max(F.coalesce(c, F.lit(False)))
    addresses = joined.groupBy("address").agg(
        F.count(F.lit(1)).alias("profiles"),
        either(F.col("consent").isin(OPTED_OUT)).alias("opted_out"),
        either(F.col("hard_bounced")).alias("hard_bounced"),
        either(F.col("complained")).alias("complained"),
    )
    return addresses.where("opted_out or hard_bounced or complained")


def deleted_people(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """The ``profile_id`` of every person who has events but no profiles row."""
    seen = events.select("profile_id").where("profile_id is not null").distinct()
    return seen.join(profiles.select("profile_id").distinct(), "profile_id", "left_anti")


def erase_deleted_people(events: DataFrame, profiles: DataFrame, target: VersionedTable) -> None:
    """Publish ``events`` in ``target`` without the id and properties of deleted people.

    Every row stays, repeated ones too. The ids of deleted people are written to
    a small table first. Spark then knows their true size before it plans the
    rewrite: below the broadcast threshold they go to every task and the events,
    with their long properties, are never shuffled; a longer list is joined by
    shuffling both sides. Readers see the new table only once it is complete.
    """
    deleted = written_once(deleted_people(events, profiles), "deleted-people").select(F.col("profile_id").alias("_deleted"))
    marked = events.join(deleted, F.col("profile_id") == F.col("_deleted"), "left")
    gone = F.col("_deleted").isNotNull()
    kept = {c: F.when(~gone, F.col(c)) for c in ("profile_id", "properties")}
    target.write(marked.withColumns(kept).select(*[f.name for f in METRIC_EVENTS.fields]))


def buyer_cohort_value(events: DataFrame, catalog: DataFrame, names: MetricNames = MetricNames()) -> DataFrame:
    """Per month of first order and later month: returning buyers, orders, revenue and value per person so far.

    Orders are first reduced to one row for each person and month. A person's
    cohort is the earliest of those rows, so it holds at most one row a month.
    """
    flags = type_flags(catalog, {"is_order": [names.placed_order]})
    found = first_copies_of_types(events, flags, ["event_id", "metric_id", "profile_id", "occurred_at", "value"])
    months = (
        found.where("profile_id is not null")
        .groupBy("profile_id", month_start(F.col("occurred_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(money(F.col("value"))).alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("profile_id")))
    )
    cells = months.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    # From here on there is one row for each cohort and month.
    per_cohort = cells.groupBy("cohort").agg(
        F.max(F.when(F.col("cohort") == F.col("month"), F.col("buyers"))).alias("people"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("buyers", "orders", "revenue")))).alias("by_month"),
    )
    last = Window.partitionBy(F.lit(0))
    grid = per_cohort.withColumn("last", F.max(F.array_max(F.map_keys("by_month"))).over(last)).select(
        "cohort", "people", "by_month", F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month")
    )
    cell = F.element_at("by_month", F.col("month"))
    number = lambda c: F.coalesce(cell.getField(c), F.lit(0))
    so_far = Window.partitionBy("cohort").orderBy("month")
    table = grid.select(
        "cohort",
        "month",
        "people",
        number("buyers").alias("buyers"),
        number("orders").alias("orders"),
        number("revenue").cast(MONEY).alias("revenue"),
    )
    return table.withColumn("value_per_person", ratio(F.sum("revenue").over(so_far), F.col("people")))
