"""A small hand-worked account: 22 events, 6 profiles, one segment, focus message m0.

Every row below is made up for the test. Times are midnight UTC; '' is a blank dimension.
"""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timezone

import pytest

from inboxlens.config import ReportConfig
from inboxlens.operators.audience import subscribed_before
from inboxlens.operators.counters import counter_row
from inboxlens.operators.report import kpi_strings, report_display, report_rows, with_kpis
from inboxlens.schemas import METRIC_CATALOG, METRIC_EVENTS, PROFILES, SEGMENT_MEMBERS, SEGMENTS

NAMES = [
    "Received Email",
    "Opened Email",
    "Clicked Email",
    "Bounced Email",
    "Dropped Email",
    "Marked Email as Spam",
    "Viewed Product",
    "Active on Site",
    "Placed Order",
    "Subscribed to List",
    "Unsubscribed from List",
]
ID = {n: f"id{i:02d}" for i, n in enumerate(NAMES)}

EVENTS = [
    (1, "Received Email", 1, "2023-12-01", "m0", "", "", "", None, 0.0),
    (2, "Received Email", 1, "2023-12-15", "m0", "", "", "", None, 0.0),
    (3, "Received Email", 1, "2024-01-10", "m0", "", "", "", None, 0.0),
    (4, "Received Email", 2, "2024-01-10", "m0", "", "", "", None, 0.0),
    (5, "Received Email", 2, "2024-01-11", "m1", "", "", "", None, 0.0),
    (6, "Received Email", 3, "2024-04-30", "m0", "", "", "", None, 0.0),
    (7, "Opened Email", 1, "2023-12-02", "m0", "", "", "", None, 0.0),
    (8, "Opened Email", 1, "2023-12-03", "m0", "", "", "", None, 0.0),
    (9, "Opened Email", 1, "2024-01-11", "m0", "", "", "", None, 0.0),
    (10, "Opened Email", 2, "2024-01-12", "m1", "", "", "", None, 0.0),
    (11, "Clicked Email", 2, "2024-01-12", "m1", "", "", "", None, 0.0),
    (12, "Bounced Email", 3, "2024-02-01", "m0", "", "", "", "Hard", 0.0),
    (13, "Bounced Email", 3, "2024-02-02", "m0", "", "", "", "Soft", 0.0),
    (14, "Marked Email as Spam", 2, "2024-01-13", "m1", "", "", "", None, 0.0),
    (15, "Dropped Email", 4, "2024-02-01", "m1", "", "", "", None, 0.0),
    (16, "Viewed Product", 1, "2024-01-12", "", "m0", "", "", None, 0.0),
    (17, "Viewed Product", 2, "2024-01-12", "", "", "", "", None, 0.0),
    (18, "Active on Site", 1, "2024-01-12", "", "m0", "", "", None, 0.0),
    (19, "Active on Site", 1, "2024-01-13", "", "m1", "", "", None, 0.0),
    (20, "Placed Order", 1, "2024-01-14", "", "m0", "f0", "f0", None, 30.0),
    (21, "Placed Order", 1, "2024-01-15", "", "m0", "f0", "f0", None, 10.0),
    (22, "Placed Order", 2, "2024-01-15", "", "", "", "", None, 50.0),
]

PROFILE_ROWS = [
    (1, "SUBSCRIBED", "2024-04-29T16:59:59+00:00", True),
    (2, "SUBSCRIBED", "2024-04-30T00:00:00+07:00", True),
    (3, "UNSUBSCRIBED", "2023-01-01T00:00:00+00:00", False),
    (4, "SUBSCRIBED", None, True),
    (5, "SUBSCRIBED", "junk", True),
    (6, "UNSUBSCRIBED", "2023-06-01T00:00:00+00:00", True),
]

T0 = datetime(2023, 1, 1, tzinfo=timezone.utc)


def utc(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def account(spark):
    events = spark.createDataFrame(
        [
            (eid, ID[name], pid, utc(day), utc(day), value, msg, amsg, aflow, flow, bounce, None)
            for eid, name, pid, day, msg, amsg, aflow, flow, bounce, value in EVENTS
        ],
        METRIC_EVENTS,
    )
    catalog = spark.createDataFrame([(ID[n], n, "email", T0, None, 1) for n in NAMES], METRIC_CATALOG)
    profiles = spark.createDataFrame(
        [(pid, None, T0, T0, (((c, ts, None),),), 1) for pid, c, ts, _ in PROFILE_ROWS], PROFILES
    )
    segments = spark.createDataFrame([("s1", "All Subscribers Segment", 5, T0, T0)], SEGMENTS)
    members = spark.createDataFrame([("s1", pid, T0) for pid, _, _, m in PROFILE_ROWS if m], SEGMENT_MEMBERS)
    return events, catalog, profiles, segments, members


CONFIG = ReportConfig(focus_message_id="m0")

EXPECTED = {
    "delivered": 4,
    "delivered_unique": 4,
    "dropped": 1,
    "spam": 1,
    "opened": 2,
    "clicked": 1,
    "bounced": 2,
    "viewed_product": 1,
    "active_on_site": 2,
    "attributed_revenue": 40,
    "attributed_buyers": 1,
    "total_orders": 3,
    "total_revenue": 90,
    "unsubscribed": 2,
    "subscribers": 5,
    "subscribers_before_cutoff": 1,
    "new_subscribers": 4,
}


def test_counters(account):
    row = counter_row(*account, CONFIG).collect()[0].asDict()
    assert {k: row[k] for k in EXPECTED} == EXPECTED


def test_report(account):
    rows = report_rows(with_kpis(counter_row(*account, CONFIG)), CONFIG).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        ("04-30-2024", "Active on Site", 50.0, 25.0, 25.0, 25.0, 50.0, 50.0, 10.0, 25.0, 30.0, 4, 5),
        ("04-30-2024", "Viewed Product", 50.0, 25.0, 25.0, 25.0, 50.0, 25.0, 10.0, 25.0, 30.0, 4, 5),
    ]


def test_total_recipients(account):
    assert with_kpis(counter_row(*account, CONFIG)).collect()[0]["total_recipients"] == 8


def test_kpi_strings_read_back(account):
    kpis = with_kpis(counter_row(*account, CONFIG))
    text = kpi_strings(kpis).collect()[0].asDict()
    values = kpis.collect()[0].asDict()
    assert text["subscribers"] == "5" and text["new_subscribers"] == "4"
    for k in ["open_rate", "click_rate", "revenue_per_email", "average_order_value"]:
        assert "e" not in text[k].lower() and "%" not in text[k]
        assert abs(float(text[k]) - values[k]) <= 1e-9 * max(1.0, abs(values[k]))


def test_no_events_gives_zeros(account, spark):
    events, catalog, profiles, segments, members = account
    empty = events.limit(0)
    row = counter_row(empty, catalog, profiles, segments, members, CONFIG).collect()[0].asDict()
    assert all(row[k] == 0 for k in EXPECTED if k not in ("unsubscribed", "subscribers", "subscribers_before_cutoff", "new_subscribers"))
    rows = report_rows(with_kpis(counter_row(empty, catalog, profiles, segments, members, CONFIG)), CONFIG).collect()
    assert len(rows) == 2 and rows[0]["open_rate"] == 0.0


def test_missing_catalog_names_zero_the_profile_counters(account):
    events, catalog, profiles, segments, members = account
    trimmed = catalog.where("name NOT IN ('Unsubscribed from List', 'Subscribed to List')")
    row = counter_row(events, trimmed, profiles, segments, members, CONFIG).collect()[0]
    assert row["unsubscribed"] == 0 and row["subscribers"] == 0 and row["new_subscribers"] == 0


def test_no_segment_of_that_name(account):
    events, catalog, profiles, segments, members = account
    config = ReportConfig(focus_message_id="m0", segment_name="No Such Segment")
    row = counter_row(events, catalog, profiles, segments, members, config).collect()[0]
    assert row["subscribers"] == 0 and row["new_subscribers"] == 0


def test_null_focus_counts_every_message(account):
    row = counter_row(*account, ReportConfig()).collect()[0]
    assert row["delivered"] == 5


def test_repeated_copies_count_once(account, spark):
    events, catalog, profiles, segments, members = account
    doubled = events.unionByName(events)
    row = counter_row(doubled, catalog.unionByName(catalog), profiles, segments, members, CONFIG).collect()[0]
    assert {k: row[k] for k in EXPECTED} == EXPECTED


def test_plan_scans_events_once_without_python(account, spark):
    row = counter_row(*account, CONFIG)
    row.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        row.explain()
    plan = buf.getvalue()
    assert "isFinalPlan=true" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The small catalog lookup is broadcast once its size is known.
    assert "BroadcastHashJoin" in plan


def test_report_display(account):
    rows = report_display(report_rows(with_kpis(counter_row(*account, CONFIG)), CONFIG)).collect()
    first = sorted(rows, key=lambda r: r["Title"])[0].asDict()
    assert first["Open Rate"] == "50.0%"
    assert first["Revenue Per Email"] == "10.0"
    assert first["New Subscribers"] == "4"
    assert first["Date"] == "04-30-2024"


def test_subscribed_before_per_segment(account):
    events, catalog, profiles, segments, members = account
    rows = subscribed_before(
        profiles, members, segments, CONFIG.segment_name, CONFIG.cutoff, CONFIG.report_tz
    ).collect()
    assert [(r["segment_id"], r["before_cutoff"]) for r in rows] == [("s1", 1)]
