"""Segment overlap without emitting pairs per person.

Each person's distinct segments are gathered into a sorted set (bounded by the
number of segments of the account), people with the same set are counted
together, and only then are segment pairs expanded, once per distinct set.
The expansion therefore grows with the number of distinct membership sets, not
with the number of people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_overlap(members: DataFrame) -> DataFrame:
    """For every pair of segments ``a < b`` sharing people: the number of shared distinct people."""
    per_person = (
        members.select("segment_id", "profile_id")
        .distinct()
        .groupBy("profile_id")
        .agg(F.array_sort(F.collect_set("segment_id")).alias("segs"))
        .where(F.size("segs") >= 2)
    )
    per_set = per_person.groupBy("segs").agg(F.count(F.lit(1)).alias("people"))
    pairs = F.flatten(
        F.transform(
            "segs",
            lambda a, i: F.transform(
                F.slice("segs", i + 2, F.size("segs")),
                lambda b: F.struct(a.alias("segment_a"), b.alias("segment_b")),
            ),
        )
    )
    exploded = per_set.select(F.explode(pairs).alias("p"), "people")
    return exploded.groupBy(F.col("p.segment_a").alias("segment_a"), F.col("p.segment_b").alias("segment_b")).agg(
        F.sum("people").alias("shared")
    )
