"""Stored service replies on small made-up bodies: every rejection reason, strict mode, rounding."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from inboxlens.operators import documents as D
from inboxlens.schemas import AGGREGATE_RESPONSES, CATALOG_PAGE, SEGMENT_DETAIL, TIMELINES
from inboxlens.sources.documents import read_documents, read_pages, read_resources

T = datetime(2024, 5, 1, tzinfo=timezone.utc)
DATES = '["2024-01-01T00:00:00+00:00", "2024-02-01T00:00:00+00:00"]'
REQUEST = '{"by": ["$message"], "measurements": ["count"], "interval": "month"}'


def reply(series: str) -> str:
    return '{"data": {"attributes": {"dates": ' + DATES + ', "data": [' + series + "]}}}"


# Made-up replies: a good series, integer and decimal numbers, and each kind of defect.
BODIES = [
    (1, reply('{"dimensions": ["m1"], "measurements": {"count": [1, 2.5]}}')),
    (2, reply('{"dimensions": ["m2"], "measurements": {"unique": [1, 2]}}')),
    (3, reply('{"dimensions": ["m3"], "measurements": {"count": [1]}}')),
    (4, reply('{"dimensions": ["m4"], "measurements": {"count": [1, null]}}')),
    (5, '{"errors": [{"status": 429, "detail": "throttled"}]}'),
    (6, '{"data": {"attributes": {"dates": ["2024-01-0'),
    (7, reply("")),
]


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame([(i, "x", T, REQUEST, b) for i, b in BODIES], AGGREGATE_RESPONSES)


def test_validate_reasons(responses):
    got = {(r["response_id"], r["series_index"]): (r["valid"], r["reason"]) for r in D.validate_series(responses).collect()}
    assert got == {
        (1, 0): (True, None),
        (2, 0): (False, "missing_measurement"),
        (3, 0): (False, "wrong_length"),
        (4, 0): (False, "null_value"),
        (5, None): (False, "error_reply"),
        (6, None): (False, "bad_body"),
    }


def test_strict_mode_fails(responses):
    with pytest.raises(Exception, match="rejected aggregate series"):
        D.validate_series(responses, strict=True).collect()


def test_scan_and_total(responses):
    rows = D.scan_aggregate_series(responses).where("response_id = 1").orderBy("month_index").collect()
    assert [(r["measurement"], r["month_index"], str(r["month"]), r["value"]) for r in rows] == [
        ("count", 0, "2024-01-01", 1.0),
        ("count", 1, "2024-02-01", 2.5),
    ]
    totals = {r["response_id"]: r["total"] for r in D.series_total(responses).collect()}
    assert totals == {1: 3.5, 2: 0.0, 3: 1.0, 4: 1.0, 7: 0.0}


def test_percent_text_rounds_the_exact_binary_value(spark):
    # Made-up timelines: rates 12.5 and 0.125 (a tie that rounds to even), a zero count, no count.
    bodies = [
        (1, '{"count": 8, "data": [{"statistic_id": "a", "timestamp": 0, "conversion_count": 1}]}'),
        (2, '{"count": 800, "data": [{"statistic_id": "a", "timestamp": 0, "conversion_count": 1}]}'),
        (3, '{"count": 0, "data": []}'),
        (4, '{"data": [{"statistic_id": "a", "timestamp": 0}]}'),
    ]
    timelines = spark.createDataFrame([(i, "x", T, b) for i, b in bodies], TIMELINES)
    got = {r["timeline_id"]: (r["rate"], r["rate_text"]) for r in D.timeline_conversion_rate(timelines).collect()}
    assert got == {1: (12.5, "12.50%"), 2: (0.125, "0.12%"), 3: (0.0, "0.00%"), 4: (None, None)}


GOOD_PAGE = '{"data": [{"id": "a", "attributes": {"name": "Opened Email"}}], "links": {}}'
# Made-up bad pages: an error reply, a cut-off page, a list, and an id of another type.
BAD_PAGES = ['{"errors": [{"status": 429}]}', GOOD_PAGE[:40], "[1]", '{"data": 5}']


@pytest.mark.parametrize("bad", BAD_PAGES)
def test_unusable_pages_stop_the_job_or_are_told(spark, tmp_path, bad):
    (tmp_path / "pages.json").write_text(f"{GOOD_PAGE}\n{bad}\n")
    with pytest.raises(Exception, match="error reply|unreadable"):
        read_pages(spark, str(tmp_path), CATALOG_PAGE).collect()
    told = read_documents(spark, str(tmp_path), CATALOG_PAGE).select("reason").collect()
    assert sorted(str(r[0]) for r in told) == sorted(["None", "error reply" if "errors" in bad else "unreadable"])


def test_indented_page_reads_like_a_flat_one(spark, tmp_path):
    (tmp_path / "page.json").write_text(json.dumps(json.loads(GOOD_PAGE), indent=2))
    items = read_pages(spark, str(tmp_path), CATALOG_PAGE, indented=True).collect()
    assert [(r["id"], r["attributes"]["name"]) for r in items] == [("a", "Opened Email")]


def test_resource_with_an_error_reply_stops_the_job(spark, tmp_path):
    (tmp_path / "segment.json").write_text(BAD_PAGES[0])
    with pytest.raises(Exception, match="error reply"):
        read_resources(spark, str(tmp_path), SEGMENT_DETAIL).collect()
