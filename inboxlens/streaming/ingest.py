"""Continuous ingest of the event feed into the clean, month-partitioned event table.

The feed is a folder of Parquet files in arrival (``ingested_at``) order, read
with Structured Streaming. Each micro-batch is processed with ``foreachBatch``:

1. a shuffle of ids alone finds the events that the batch holds more than once
   or that are already stored (looked for in the batch's ``event_id`` range, so
   Parquet statistics skip unrelated files);
2. only the rows of those events are compared to find first copies; every other
   row is one already, and is read straight from the feed where it is needed;
3. rows with an unknown ``metric_id`` go to the quarantine table;
4. the new events are appended, partitioned by month and sorted by
   ``event_id`` within each file (so step 1 of later batches skips most files).

Looking for stored events also makes a replayed micro-batch (after a crash
between writing and committing progress) a no-op, so together with the
checkpointed source offsets every event lands exactly once. Because the feed is
in arrival order, the first copy of an event always arrives in the earliest
batch that holds it.

Before anything is stored, the batch's new events of all types, also unknown
ones, go to the event hooks, and the rows about to be added to the clean table
go to the clean hooks (see :mod:`inboxlens.streaming.cells`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inboxlens.operators.catalog import catalog_ids
from inboxlens.operators.ingest import clean_rows, split_known
from inboxlens.schemas import CLEAN_EVENTS, METRIC_EVENTS, QUARANTINE
from inboxlens.sources.versioned import fresh_folder, path_exists, remove_own_path, written_to

BatchHook = Callable[[DataFrame, int], None]
EVENT_FIELDS = [f.name for f in METRIC_EVENTS.fields]


def event_feed(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event feed as a stream, read with the declared event schema.

    ``feed_path`` names (or globs) the folders that hold the feed files.
    """
    reader = spark.readStream.schema(METRIC_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean event table as written so far."""
    return spark.read.schema(CLEAN_EVENTS).parquet(clean_path)


def id_range(rows: DataFrame) -> tuple[int, int] | None:
    """The smallest and largest ``event_id`` of ``rows``; None where no row has one."""
    lowest, highest = rows.agg(F.min("event_id"), F.max("event_id")).first()
    return None if lowest is None else (lowest, highest)


def _stored(spark: SparkSession, path: str, schema, keys: list[str], ids: tuple[int, int] | None) -> DataFrame | None:
    """The ``keys`` in the table at ``path`` with an ``event_id`` in the range ``ids``; None where there can't be any."""
    if ids is None or not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).select(*keys).where(F.col("event_id").between(*ids))


def repeated_ids(batch: DataFrame, clean: DataFrame | None, quarantined: DataFrame | None) -> DataFrame:
    """The batch's ``event_id`` values that need a comparison: held more than once, or in a table already.

    ``stored`` and ``set_aside`` tell whether the clean table and the quarantine hold the event.
    """
    no, yes = F.lit(False), F.lit(True)
    seen = batch.select("event_id", F.lit(1).alias("copies"), no.alias("stored"), no.alias("set_aside"))
    if clean is not None:
        seen = seen.union(clean.select("event_id", F.lit(0), yes, no))
    if quarantined is not None:
        seen = seen.union(quarantined.select("event_id", F.lit(0), no, yes))
    ids = seen.groupBy("event_id").agg(
        F.sum("copies").alias("copies"), F.max("stored").alias("stored"), F.max("set_aside").alias("set_aside")
    )
    return ids.where("copies > 1 or (copies = 1 and (stored or set_aside))").drop("copies")


def first_arrivals(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Of each event the first copy (``is_first``) and the first one of a known type (``is_clean``), mostly the same row.

    The order of copies is that of :func:`inboxlens.operators.events.first_copies`.
    """
    ids = catalog_ids(catalog).select("metric_id", F.lit(True).alias("known"))
    others = [F.col(c).asc_nulls_first() for c in EVENT_FIELDS if c not in ("event_id", "ingested_at")]
    copies = Window.partitionBy("event_id").orderBy(F.col("ingested_at").asc_nulls_first(), *others)
    known_so_far = F.count_if("known").over(copies.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = rows.join(ids, "metric_id", "left").withColumns(
        {
            "is_first": F.row_number().over(copies) == 1,
            "is_clean": F.col("known").isNotNull() & (known_so_far == 1),
        }
    )
    return ranked.where("is_first or is_clean").drop("known")


class CleanEventWriter:
    """``foreachBatch`` function that appends new first copies and quarantines unknown types."""

    def __init__(
        self,
        catalog: DataFrame,
        clean_path: str,
        quarantine_path: str,
        clean_hooks: list[BatchHook] | None = None,
        event_hooks: list[BatchHook] | None = None,
    ):
        self.catalog = catalog
        self.clean_path = clean_path
        self.quarantine_path = quarantine_path
        self.clean_hooks = clean_hooks or []
        self.event_hooks = event_hooks or []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = fresh_folder(batch.sparkSession, "event-batch")
        try:
            self._process(batch, batch_id, folder)
        finally:
            remove_own_path(batch.sparkSession, folder)

    def _process(self, batch: DataFrame, batch_id: int, folder: str) -> None:
        """Store the batch; ``folder`` holds its repeated events meanwhile."""
        spark = batch.sparkSession
        ids = id_range(batch)
        stored = _stored(spark, self.clean_path, CLEAN_EVENTS, ["event_id"], ids)
        set_aside = _stored(spark, self.quarantine_path, QUARANTINE, ["event_id"], ids)
        # Both are mostly small next to the batch. They are written, so that Spark knows their
        # size when it joins them and computes them once.
        repeated = written_to(repeated_ids(batch, stored, set_aside), os.path.join(folder, "ids"))
        compared = written_to(self._compared(batch, repeated), os.path.join(folder, "events"))
        # Every other row is the only copy of its event, and so the first.
        single = batch.where("event_id is not null").join(repeated, "event_id", "left_anti")
        new = single.select(*EVENT_FIELDS).union(
            compared.where("is_first and not stored and not set_aside").select(*EVENT_FIELDS)
        )
        for hook in self.event_hooks:
            hook(new.select("event_id", "metric_id", "profile_id", "occurred_at", "value"), batch_id)
        known, _ = split_known(single, self.catalog)
        fresh = clean_rows(
            known.select(*EVENT_FIELDS).union(compared.where("is_clean and not stored").select(*EVENT_FIELDS))
        )
        for hook in self.clean_hooks:
            hook(fresh, batch_id)
        self._set_aside(batch, ids)
        # Dealt out by month, so that the number of files, which later batches read again,
        # follows the size of the data and not the number of tasks.
        by_month = fresh.hint("rebalance", "month").sortWithinPartitions("month", "event_id")
        by_month.write.mode("append").partitionBy("month").parquet(self.clean_path)

    def _compared(self, batch: DataFrame, repeated: DataFrame) -> DataFrame:
        """First copies of the events in ``repeated``, and of the rows without an id, which count as one event."""
        rows = batch.join(repeated, "event_id", "left").where("event_id is null or stored is not null")
        return first_arrivals(rows.fillna(False, ["stored", "set_aside"]), self.catalog)

    def _set_aside(self, batch: DataFrame, ids: tuple[int, int] | None) -> None:
        """Append the batch's rows of unknown types to the quarantine table, each once."""
        keys = ["event_id", "ingested_at"]
        _, unknown = split_known(batch, self.catalog)
        bad = unknown.select(*[f.name for f in QUARANTINE.fields]).dropDuplicates(keys)
        stored = _stored(batch.sparkSession, self.quarantine_path, QUARANTINE, keys, ids)
        if stored is not None:
            bad = bad.join(stored, keys, "left_anti")
        bad.write.mode("append").parquet(self.quarantine_path)


def start_ingest(
    spark: SparkSession,
    feed_path: str,
    catalog: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    clean_hooks: list[BatchHook] | None = None,
    event_hooks: list[BatchHook] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream; progress is kept in ``checkpoint_path``."""
    writer = CleanEventWriter(catalog, clean_path, quarantine_path, clean_hooks, event_hooks)
    stream = event_feed(spark, feed_path, max_files_per_trigger)
    sink = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_path)
    sink = sink.trigger(availableNow=True) if available_now else sink.trigger(processingTime="1 minute")
    return sink.start()
