"""The account's event-type catalog.

The catalog export repeats an id when pages overlap, two ids can share a name,
and names that differ only by case or a trailing space are different types.
Names are therefore matched exactly and the catalog is reduced to one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """One row per ``metric_id`` with its name, integration, created and updated."""
    fields = ["name", "integration", "created", "updated"]
    one = catalog.groupBy("metric_id").agg(F.min(F.struct(*fields)).alias("_m"))
    return one.select("metric_id", *[F.col(f"_m.{c}").alias(c) for c in fields])


def name_lookup(catalog: DataFrame, names: list[str] | None) -> DataFrame:
    """``(metric_id, name)`` of every catalog id whose name is exactly one of ``names`` (``None``: all)."""
    chosen = catalog if names is None else catalog.where(F.col("name").isin(names))
    return chosen.select("metric_id", "name").distinct()


def type_flags(catalog: DataFrame, flags: dict[str, list[str]]) -> DataFrame:
    """One row per ``metric_id`` that has any of the flags, with one boolean column per flag.

    A flag is true when a catalog entry of that id is named exactly like one of
    the flag's names. Events joined with it never repeat, whatever the catalog repeats.
    """
    named = catalog.where(F.col("name").isin(sorted({n for names in flags.values() for n in names})))
    return named.groupBy("metric_id").agg(*[F.max(F.col("name").isin(names)).alias(f) for f, names in flags.items()])


def with_metric_names(events: DataFrame, catalog: DataFrame, names: list[str] | None) -> DataFrame:
    """Events of the named types with their ``name``; unknown ids and other types drop out.

    The lookup holds one row per matching id, so repeated catalog entries never
    repeat events. Spark broadcasts it when its size is under the broadcast
    threshold (checked again at run time by adaptive execution) and shuffles both
    sides otherwise.
    """
    return events.join(name_lookup(catalog, names), "metric_id", "inner")


def catalog_gates(catalog: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row: per alias, 1 when some catalog entry is named exactly like its name, else 0."""
    return catalog.agg(
        *[F.coalesce(F.max(F.when(F.col("name") == F.lit(n), 1)), F.lit(0)).alias(a) for a, n in names.items()]
    )
