"""Profiles, consent and segments.

Profiles are exported in pages; a person can appear again on a later page with
a later ``updated``. A person's *state* is the row with the greatest
``updated`` (then the greatest ``page``). Segment sizes are read as stored,
while segment members are listed in a separate bridge table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.consent import marketing, parse_consent_time
from inboxlens.functions.timecols import instant, local_wallclock

STATE_FIELDS = ["email", "consent", "consent_timestamp", "has_marketing"]


def profile_state(profiles: DataFrame, fields: list[str] = STATE_FIELDS) -> DataFrame:
    """One row per ``profile_id``: its latest row (greatest ``updated``, then ``page``).

    Output columns are ``profile_id`` and ``fields`` out of ``email``,
    ``consent``, ``consent_timestamp`` and ``has_marketing`` (whether the
    ``subscriptions.email.marketing`` record is present).
    """
    m = marketing()
    source = {
        "email": F.col("email"),
        "consent": m.getField("consent"),
        "consent_timestamp": m.getField("consent_timestamp"),
        "has_marketing": m.isNotNull(),
    }
    flat = profiles.select("profile_id", "updated", "page", *[source[f].alias(f) for f in fields])
    order = [F.col(c).desc_nulls_last() for c in ("updated", "page", *fields)]
    latest = F.row_number().over(Window.partitionBy("profile_id").orderBy(*order))
    ranked = flat.withColumn("_latest", latest)
    return ranked.where(F.col("_latest") == 1).select("profile_id", *fields)


CONSENT_FIELDS = ["consent", "consent_timestamp", "has_marketing"]


def profile_consent(profiles: DataFrame, zone: str, state: DataFrame | None = None) -> DataFrame:
    """Current marketing consent per profile that has the consent record.

    ``state`` may pass an already computed ``profile_state(profiles, CONSENT_FIELDS)``
    so that one plan shares a single shuffle of the profiles.
    """
    state = state if state is not None else profile_state(profiles, CONSENT_FIELDS)
    return state.where("has_marketing").select(
        "profile_id",
        "consent",
        "consent_timestamp",
        parse_consent_time(F.col("consent_timestamp"), zone).alias("consent_at"),
    )


def localize_consent_time(profiles: DataFrame, zone: str) -> DataFrame:
    """Every profiles row with its consent instant and that instant's wall clock in ``zone``."""
    at = parse_consent_time(marketing().getField("consent_timestamp"), zone)
    return profiles.select("profile_id", "updated", at.alias("consent_at")).withColumn(
        "consent_local", local_wallclock(F.col("consent_at"), zone)
    )


def named_segments(segments: DataFrame, name: str) -> DataFrame:
    """Segments whose name equals ``name`` exactly (case, spaces and Unicode as stored)."""
    return segments.where(F.col("name") == F.lit(name))


def segment_memberships(members: DataFrame, segments: DataFrame, name: str) -> DataFrame:
    """Distinct ``(segment_id, profile_id)`` memberships of the segments named ``name``."""
    seg_ids = named_segments(segments, name).select("segment_id")
    return members.join(seg_ids, "segment_id", "left_semi").select("segment_id", "profile_id").distinct()


def segment_profiles(profiles: DataFrame, members: DataFrame, segments: DataFrame, name: str) -> DataFrame:
    """Members of the segments named ``name`` that have a profiles row, with their current consent."""
    state = profile_state(profiles, ["consent", "consent_timestamp"])
    return segment_memberships(members, segments, name).join(state, "profile_id", "inner").select(
        "segment_id", "profile_id", "consent", "consent_timestamp"
    )


def subscribed_before(
    profiles: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    name: str,
    cutoff: datetime,
    zone: str,
    state: DataFrame | None = None,
) -> DataFrame:
    """One row per named segment: members subscribed with a consent time strictly before ``cutoff``."""
    consent = profile_consent(profiles, zone, state)
    early = consent.where((F.col("consent") == "SUBSCRIBED") & (F.col("consent_at") < instant(cutoff)))
    memberships = segment_memberships(members, segments, name)
    hits = memberships.join(early.select("profile_id"), "profile_id", "left_semi")
    return hits.groupBy("segment_id").agg(F.count(F.lit(1)).alias("before_cutoff"))


def segment_sizes(segments: DataFrame, members: DataFrame) -> DataFrame:
    """Per segment: stored ``profile_count`` and the number of distinct members listed."""
    listed = members.select("segment_id", "profile_id").distinct().groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("member_count")
    )
    return (
        segments.join(listed, "segment_id", "left")
        .select(
            "segment_id",
            "name",
            "profile_count",
            F.coalesce("member_count", F.lit(0).cast("long")).alias("member_count"),
        )
    )
