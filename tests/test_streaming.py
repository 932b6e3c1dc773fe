"""The streaming ingest's batch function on small made-up batches: arrival order, replays, quarantine."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from inboxlens.config import DEFAULT_CONFIG
from inboxlens.schemas import METRIC_CATALOG, METRIC_EVENTS
from inboxlens.sources.versioned import fresh_folder
from inboxlens.streaming.cells import MonthlyCells, StreamingCounters
from inboxlens.streaming.ingest import CleanEventWriter, read_clean, repeated_ids
from inboxlens.streaming.jobs import StreamLayout, run_pipeline

T = datetime(2024, 1, 5, tzinfo=timezone.utc)


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def events(spark, rows):
    # Made-up events: (event_id, metric_id, profile_id, occurred day, ingested day, message_id).
    full = [(e, m, p, at(o), at(i), 1.0, msg, None, None, None, None, None) for e, m, p, o, i, msg in rows]
    return spark.createDataFrame(full, METRIC_EVENTS)


def test_first_copy_wins_and_replays_add_nothing(spark):
    catalog = spark.createDataFrame([("rcv", "Received Email", None, T, None, 1)], METRIC_CATALOG)
    base = fresh_folder(spark, "stream-test")
    cells = MonthlyCells(os.path.join(base, "cells"))
    writer = CleanEventWriter(catalog, os.path.join(base, "clean"), os.path.join(base, "quarantine"), event_hooks=[cells])
    first = events(spark, [(1, "rcv", 7, 2, 2, "a"), (2, "rcv", 8, 3, 3, "a"), (3, "zzz", 8, 3, 3, "a")])
    later = events(spark, [(1, "rcv", 7, 2, 9, "b"), (4, "rcv", 7, 4, 9, "a"), (4, "rcv", 7, 4, 9, "a")])
    writer(first, 0)
    writer(later, 1)
    writer(later, 1)
    clean = {r["event_id"]: r["message_id"] for r in read_clean(spark, os.path.join(base, "clean")).collect()}
    assert clean == {1: "a", 2: "a", 4: "a"}
    quarantined = spark.read.parquet(os.path.join(base, "quarantine")).collect()
    assert [r["event_id"] for r in quarantined] == [3]
    got = {(r["metric_id"], r["n"], r["people"]) for r in cells.result(spark).collect()}
    assert got == {("rcv", 3, 2), ("zzz", 1, 1)}


def test_known_copy_is_stored_when_an_unknown_one_came_first(spark):
    catalog = spark.createDataFrame([("rcv", "Received Email", None, T, None, 1)], METRIC_CATALOG)
    base = fresh_folder(spark, "stream-test")
    cells = MonthlyCells(os.path.join(base, "cells"))
    writer = CleanEventWriter(catalog, os.path.join(base, "clean"), os.path.join(base, "quarantine"), event_hooks=[cells])
    writer(events(spark, [(1, "zzz", 7, 2, 2, "a"), (1, "rcv", 7, 2, 3, "b"), (1, "rcv", 7, 2, 4, "c")]), 0)
    assert [r["message_id"] for r in read_clean(spark, os.path.join(base, "clean")).collect()] == ["b"]
    assert [(r["metric_id"], r["n"]) for r in cells.result(spark).collect()] == [("zzz", 1)]


def test_a_batch_writes_files_by_size_and_not_by_task(spark, tmp_path):
    catalog = spark.createDataFrame([("rcv", "Received Email", None, T, None, 1)], METRIC_CATALOG)
    writer = CleanEventWriter(catalog, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    rows = [(i, "rcv", i, 2, 3, "a") for i in range(200)]
    writer(events(spark, rows), 0)
    writer(events(spark, [(i + 100, *row) for i, *row in rows]), 1)
    assert read_clean(spark, str(tmp_path / "clean")).count() == 300
    assert len(list((tmp_path / "clean").glob("month=*/*.parquet"))) == 2


def test_monthly_cells_are_added_up_in_two_shuffles(spark, tmp_path):
    cells = MonthlyCells(str(tmp_path / "cells"))
    cells(events(spark, [(1, "rcv", 7, 2, 2, "a"), (2, "rcv", None, 2, 2, "a")]), 0)
    cells(events(spark, [(3, "rcv", 7, 3, 3, "a")]), 1)
    result = cells.result(spark)
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert [(r["n"], r["people"], r["total"]) for r in result.collect()] == [(3, 1, 3)]


def test_a_batch_adds_only_its_own_events_to_the_counters(spark, tmp_path):
    catalog = spark.createDataFrame([("rcv", "Received Email", None, T, None, 1)], METRIC_CATALOG)
    catalog.write.parquet(str(tmp_path / "metric_catalog.parquet"))
    layout = StreamLayout(str(tmp_path / "pipeline"))
    for rows in ([(i, "rcv", i, 2, 3, "a") for i in range(50)], [(7, "rcv", 7, 2, 4, "a"), (90, "rcv", 7, 2, 4, "a")]):
        events(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        run_pipeline(spark, str(tmp_path / "feed"), str(tmp_path), layout)
    log = spark.read.parquet(layout.counters).groupBy("batch_id").sum("n").collect()
    assert dict(map(tuple, log)) == {0: 50, 1: 1}


def test_replayed_batches_leave_the_counter_cells_as_they_were(spark, tmp_path):
    catalog = spark.createDataFrame([("rcv", "Received Email", None, T, None, 1)], METRIC_CATALOG)
    counters = StreamingCounters(catalog, DEFAULT_CONFIG, str(tmp_path / "counters"))
    writer = CleanEventWriter(catalog, str(tmp_path / "clean"), str(tmp_path / "quarantine"), clean_hooks=[counters])
    writer(events(spark, [(1, "rcv", 7, 2, 2, "a"), (2, "rcv", 8, 2, 2, "a"), (3, "zzz", 8, 2, 2, "a")]), 0)
    later = events(spark, [(1, "rcv", 7, 2, 9, "a"), (4, "rcv", 7, 4, 9, "a"), (4, "rcv", 7, 4, 9, "a")])
    writer(later, 1)
    writer(later, 1)
    assert [(r["dim1"], r["n"], r["people"]) for r in counters.sums.cells(spark).collect()] == [("a", 3, 2)]


def test_only_repeated_and_stored_events_are_compared(spark):
    batch = events(spark, [(i, "rcv", i, 2, 3, "a") for i in (1, 2, 2, 3, 4)])
    clean, quarantined = (spark.createDataFrame([(i,), (9,)], "event_id long") for i in (3, 4))
    found = repeated_ids(batch, clean, quarantined).collect()
    assert sorted(map(tuple, found)) == [(2, False, False), (3, True, False), (4, False, True)]


def test_rows_without_an_id_count_as_one_event(spark, tmp_path):
    catalog = spark.createDataFrame([("rcv", "Received Email", None, T, None, 1)], METRIC_CATALOG)
    writer = CleanEventWriter(catalog, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    writer(events(spark, [(None, "rcv", 7, 2, 4, "b"), (None, "rcv", 8, 2, 3, "a"), (1, "rcv", 8, 2, 3, "c")]), 0)
    assert sorted(r["message_id"] for r in read_clean(spark, str(tmp_path / "clean")).collect()) == ["a", "c"]
