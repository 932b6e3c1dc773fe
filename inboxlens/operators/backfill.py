"""Report rows for a range of days in one pass.

Between the days of a backfill only the subscriber cutoff and the date label
change: the event counters cover the fixed report period. The event counters
are therefore computed once, and the members subscribed before each day's
local midnight come from one histogram of subscription days and a running sum.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.config import ReportConfig
from inboxlens.functions.timecols import date_label, local_date
from inboxlens.operators.audience import profile_consent, segment_memberships
from inboxlens.operators.counters import counter_row
from inboxlens.operators.report import report_rows, with_kpis


def day_sequence(first_day: date, last_day: date):
    """The calendar dates from ``first_day`` to ``last_day`` as an array literal."""
    return F.sequence(F.lit(first_day), F.lit(last_day))


def subscribed_before_by_day(
    profiles: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    config: ReportConfig,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """``(day, before)``: named-segment members subscribed before local midnight of each day.

    Members are counted per segment, as in the counter row. Subscription days
    before the range are folded into the day before it, so the histogram holds
    at most one row per day of the range plus one.
    """
    zone = config.report_tz
    consent = profile_consent(profiles, zone).where(
        (F.col("consent") == "SUBSCRIBED") & F.col("consent_at").isNotNull()
    )
    hits = segment_memberships(members, segments, config.segment_name).join(
        consent.select("profile_id", "consent_at"), "profile_id", "inner"
    )
    day = local_date(F.col("consent_at"), zone)
    floor_day = F.lit(first_day - timedelta(days=1))
    hist = (
        hits.where(day < F.lit(last_day))
        .groupBy(F.greatest(day, floor_day).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("kind", F.lit(1))
    )
    marks = hist.sparkSession.range(1).select(
        F.explode(day_sequence(first_day, last_day)).alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0).alias("kind")
    )
    # Marks sort before histogram rows of the same day, so each mark sums the days before it.
    running = Window.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = hist.unionByName(marks).withColumn("before", F.sum("n").over(running))
    return both.where(F.col("kind") == 0).select("day", "before")


def backfill_batches(
    events: DataFrame,
    catalog: DataFrame,
    profiles: DataFrame,
    segments: DataFrame,
    members: DataFrame,
    config: ReportConfig,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """The report rows of every day from ``first_day`` to ``last_day`` (local dates)."""
    base = counter_row(events, catalog, profiles, segments, members, config, with_cutoff=False)
    per_day = subscribed_before_by_day(profiles, members, segments, config, first_day, last_day)
    days = base.withColumn("day", F.explode(day_sequence(first_day, last_day))).drop("subscribers_before_cutoff")
    joined = days.join(per_day, "day", "left")
    before = F.when(F.col("list_gate"), F.coalesce(F.col("before"), F.lit(0))).otherwise(F.lit(0))
    counters = joined.withColumn("subscribers_before_cutoff", before.cast("long")).withColumn(
        "new_subscribers", F.col("subscribers") - F.col("subscribers_before_cutoff")
    )
    return report_rows(with_kpis(counters), config, date=date_label(F.col("day")))
