"""How joins with small tables are planned.

Joins with the account's dimension tables (event types, segments, one run's
report rows, a seed timeline's entries) carry no broadcast hint. Spark
broadcasts such a side only when its estimated size is below
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution repeats that
check on the actual size of each finished stage, turning a shuffle join into a
broadcast join when the side proved small. A side that turns out large is
joined by shuffling both sides, so nothing unbounded is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session settings that keep the size checks above in force.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
}


def apply_adaptive_settings(spark: SparkSession) -> None:
    """Turn on adaptive execution, skew-join splitting and the default broadcast threshold."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
