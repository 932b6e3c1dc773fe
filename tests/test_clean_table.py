"""Counters over the clean month-partitioned event table equal those over the raw export."""

from __future__ import annotations

import contextlib
import io

from inboxlens.operators.ingest import ingest_events
from inboxlens.plans import reporting
from inboxlens.sources.tables import Tables
from inboxlens.sources.versioned import VersionedTable, fresh_folder


def test_counters_from_clean_table(spark, sf001):
    t = Tables(spark, sf001)
    clean = VersionedTable(spark, fresh_folder(spark, "clean-test"))
    quarantine = VersionedTable(spark, fresh_folder(spark, "quarantine-test"))
    ingest_events(t.events, t.catalog, clean, quarantine)
    from_clean = reporting.counter_summary_from_clean(spark, sf001, clean.current())
    assert from_clean.collect() == reporting.counter_summary(spark, sf001).collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        from_clean.explain()
    assert "PartitionFilters: [isnotnull(month" in buf.getvalue()
