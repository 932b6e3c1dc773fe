"""Single counters read only their own tables, and no exported page goes missing."""

from __future__ import annotations

import json
import os
import re

import pytest

from inboxlens.plans import reporting
from inboxlens.schemas import CATALOG_PAGE, SEGMENT_DETAIL
from inboxlens.sources.documents import read_pages, read_resources

EVENT_TABLES = {"metric_events", "metric_catalog"}
READS = {
    **{name: EVENT_TABLES for name in ("delivered", "dropped", "bounced", "total_revenue", "open_rate", "average_order_value")},
    "subscribers": {"segments", "metric_catalog"},
    "unsubscribed": {"profiles", "metric_catalog"},
    "new_subscribers": {"segments", "segment_members", "profiles", "metric_catalog"},
}


@pytest.mark.parametrize("name", sorted(READS))
def test_a_counter_reads_only_its_tables(spark, sf0001, name):
    files = getattr(reporting, name)(spark, sf0001).inputFiles()
    assert {re.sub(r"\.parquet.*", "", os.path.relpath(f.removeprefix("file://"), sf0001)) for f in files} == READS[name]


def test_indented_and_cut_off_pages(spark, tmp_path):
    page = json.dumps({"data": [{"id": "AbC123"}]}, indent=2)
    (tmp_path / "a.json").write_text(page)
    assert read_pages(spark, str(tmp_path), CATALOG_PAGE, indented=True).count() == 1
    with pytest.raises(Exception, match="unreadable in file"):
        read_pages(spark, str(tmp_path), CATALOG_PAGE).collect()
    (tmp_path / "b.json").write_text(page[:-9])  # deliberately cut off
    with pytest.raises(Exception, match="unreadable in file"):
        read_pages(spark, str(tmp_path), CATALOG_PAGE, indented=True).collect()
    with pytest.raises(Exception, match="unreadable in file"):
        read_resources(spark, str(tmp_path), SEGMENT_DETAIL, indented=True).count()
