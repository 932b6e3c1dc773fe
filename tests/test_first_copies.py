"""Picking first copies inside a period equals removing copies over all times, then filtering."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from inboxlens.config import DEFAULT_CONFIG
from inboxlens.operators.aggregate import report_events
from inboxlens.operators.events import first_copies, first_copies_in_range, first_copies_of_types, in_range
from inboxlens.sources.tables import Tables

COLUMNS = ["event_id", "metric_id", "occurred_at"]
BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
START = BASE + timedelta(days=3)
END = BASE + timedelta(days=6)

# Made-up copies keyed by (event_id, arrival day); copies with the same arrival are identical,
# while later copies of an event may carry another occurrence day or type.
COPIES = st.dictionaries(
    keys=st.tuples(st.integers(1, 6), st.integers(0, 9)),
    values=st.tuples(st.integers(0, 9), st.sampled_from(["a", "b"])),
    max_size=14,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(copies=COPIES, repeats=st.integers(1, 2))
def test_same_rows_as_removing_copies_first(spark, copies, repeats):
    rows = [
        (eid, metric, BASE + timedelta(days=occ), BASE + timedelta(days=arr))
        for (eid, arr), (occ, metric) in copies.items()
    ] * repeats
    events = spark.createDataFrame(rows, "event_id long, metric_id string, occurred_at timestamp, ingested_at timestamp")
    want = in_range(first_copies(events, COLUMNS), START, END)
    got = first_copies_in_range(events, START, END, COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(copies=COPIES)
def test_copies_that_differ_in_type(spark, copies):
    rows = [(eid, metric, BASE + timedelta(days=occ), BASE + timedelta(days=arr)) for (eid, arr), (occ, metric) in copies.items()]
    events = spark.createDataFrame(rows, "event_id long, metric_id string, occurred_at timestamp, ingested_at timestamp")
    types = spark.createDataFrame([("a", "Opened")], "metric_id string, name string")
    first = first_copies(events, COLUMNS).where("metric_id = 'a'")
    for period in ((), (START, END)):
        want = in_range(first, *period) if period else first
        got = first_copies_of_types(events, types, COLUMNS, *period).select(*COLUMNS)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_other_types_are_dropped_before_the_wide_shuffle(spark, sf001):
    events, catalog = Tables(spark, sf001).events, Tables(spark, sf001).catalog
    dropped = report_events(events, catalog, DEFAULT_CONFIG, ["Dropped Email"], ["message_id"])
    plan = dropped._jdf.queryExecution().executedPlan().toString().splitlines()
    wide = [k for k, line in enumerate(plan) if "FileScan" in line and "message_id" in line]
    assert len(wide) == 1
    # Parents are printed above their children: from the scan up to its shuffle, events meet the wanted types.
    shuffle = max(k for k, line in enumerate(plan[: wide[0]]) if "Exchange hashpartitioning(event_id" in line)
    assert any("Join [metric_id" in line and "LeftSemi" in line for line in plan[shuffle : wide[0]])


def test_hot_copy_group(spark):
    # Made-up feed where one event's copies are a third of all rows.
    hot = [(1, "a", BASE + timedelta(days=4), BASE + timedelta(days=5 + i % 3)) for i in range(3000)]
    hot.append((1, "b", BASE + timedelta(days=9), BASE + timedelta(days=1)))
    rest = [(i, "a", BASE + timedelta(days=i % 9), BASE + timedelta(days=i % 9)) for i in range(2, 6002)]
    events = spark.createDataFrame(hot + rest, "event_id long, metric_id string, occurred_at timestamp, ingested_at timestamp")
    firsts = {r["event_id"]: r for r in first_copies(events.repartition(8), COLUMNS).collect()}
    assert len(firsts) == 6001
    assert firsts[1]["metric_id"] == "b"
    in_period = first_copies_in_range(events.repartition(8), START, END, COLUMNS).collect()
    assert 1 not in {r["event_id"] for r in in_period}
    assert len(in_period) == len([r for r in firsts.values() if START <= r["occurred_at"].astimezone(timezone.utc) < END])
