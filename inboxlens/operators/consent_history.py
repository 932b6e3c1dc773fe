"""Each person's marketing consent over time, kept from one profile export to the next.

The stored table holds every known version of a person: when it became valid,
and its consent. Periods of equal consent are derived from it. Storing only the
periods would not do, as a version that arrives late can split one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from inboxlens.functions.consent import marketing
from inboxlens.sources.versioned import VersionedTable

VERSIONS = StructType(
    [
        StructField("profile_id", LongType()),
        StructField("updated", TimestampType()),
        StructField("page", IntegerType()),
        StructField("consent", StringType()),
    ]
)


def _one_each(versions: DataFrame) -> DataFrame:
    """One version for each person and time: the one on the last page, then with the greatest consent (null is least)."""
    best = versions.groupBy("profile_id", "updated").agg(F.max(F.struct("page", "consent")).alias("best"))
    return best.select("profile_id", "updated", "best.page", "best.consent")


def add_export(history: VersionedTable, profiles: DataFrame) -> None:
    """Add the versions of a profile export to the stored ones.

    The result doesn't depend on the order of exports, and adding one twice
    changes nothing. Readers see the new table only once it is complete.
    """
    new = profiles.select("profile_id", "updated", "page", marketing().getField("consent").alias("consent"))
    known = history.read(VERSIONS).unionByName(new) if history.exists() else new
    history.write(_one_each(known))


def consent_periods(versions: DataFrame) -> DataFrame:
    """Periods ``[valid_from, valid_to)`` of equal consent for each person; the last one has no ``valid_to``."""
    in_order = Window.partitionBy("profile_id").orderBy("updated")
    changed = F.lag(F.lit(1)).over(in_order).isNull() | ~F.col("consent").eqNullSafe(F.lag("consent").over(in_order))
    starts = versions.withColumn("changed", changed).where("changed")
    return starts.select(
        "profile_id", "consent", F.col("updated").alias("valid_from"), F.lead("updated").over(in_order).alias("valid_to")
    )
