"""Properties of the report-history maintenance on small hand-made tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row

from inboxlens.operators import history as H
from inboxlens.schemas import REPORT
from inboxlens.sources.versioned import VersionedTable, fresh_folder, list_children


def report(spark, rows):
    full = [tuple(r) + (None,) * (13 - len(r)) for r in rows]
    return spark.createDataFrame(full, REPORT)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_updates_inserts_and_keeps_the_rest(spark):
    target = report(
        spark,
        [
            ("04-01-2024", "Active on Site", 1.0),
            ("04-01-2024", "Active on Site", 1.0),
            ("04-02-2024", "Viewed Product", 2.0),
            (None, "Viewed Product", 3.0),
        ],
    )
    source = report(spark, [("04-01-2024", "Active on Site", 9.0), ("04-03-2024", "Active on Site", 7.0)])
    got = as_set(H.upsert(target, source))
    rates = sorted((r[0] or "", r[1], r[2]) for r in got)
    assert rates == [
        ("", "Viewed Product", 3.0),
        ("04-01-2024", "Active on Site", 9.0),
        ("04-01-2024", "Active on Site", 9.0),
        ("04-02-2024", "Viewed Product", 2.0),
        ("04-03-2024", "Active on Site", 7.0),
    ]


def test_null_keys_never_match(spark):
    target = report(spark, [(None, "Active on Site", 1.0)])
    source = report(spark, [(None, "Active on Site", 5.0)])
    got = sorted(r[2] for r in H.upsert(target, source).collect())
    assert got == [1.0, 5.0]


def test_conform_matches_columns_by_name(spark):
    stored = spark.createDataFrame([Row(title="t", delivery_rate=7.0, bounce_rate=3.0, extra=1, date="01-01-2024")])
    row = H.conform(stored).collect()[0]
    assert row["delivery_rate"] == 7.0 and row["bounce_rate"] == 3.0
    assert row["open_rate"] is None and "extra" not in row.asDict()


def test_refresh_is_idempotent_and_leaves_no_staging(spark):
    table = VersionedTable(spark, fresh_folder(spark, "history-test"))
    seed = report(spark, [("04-01-2024", "Active on Site", 1.0), ("04-01-2024", "Active on Site", 1.0)])
    batch = report(spark, [("04-02-2024", "Active on Site", 2.0), ("04-02-2024", "Viewed Product", 3.0)])
    H.refresh(table, batch, seed=seed)
    first = as_set(table.read())
    H.refresh(table, batch, seed=seed)
    assert as_set(table.read()) == first
    assert len(first) == 3
    assert list_children(spark, os.path.join(table.path, H.STAGING)) == []


def test_conflicting_batch_fails_and_history_is_unchanged(spark):
    table = VersionedTable(spark, fresh_folder(spark, "history-test"))
    seed = report(spark, [("04-01-2024", "Active on Site", 1.0)])
    H.refresh(table, report(spark, [("04-02-2024", "Active on Site", 2.0)]), seed=seed)
    before = as_set(table.read())
    bad = report(spark, [("04-03-2024", "Active on Site", 2.0), ("04-03-2024", "Active on Site", 4.0)])
    with pytest.raises(H.ConflictingBatchError):
        H.refresh(table, bad, seed=seed)
    assert as_set(table.read()) == before
    assert list_children(spark, os.path.join(table.path, H.STAGING)) == []


def test_unpublished_version_is_ignored(spark):
    table = VersionedTable(spark, fresh_folder(spark, "history-test"))
    H.ensure_table(table, report(spark, [("04-01-2024", "Active on Site", 1.0)]))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        report(spark, [("04-09-2024", "Active on Site", 5.0)]).write.parquet(
            os.path.join(table.path, "_v0000000009_" + "0" * 32)
        )
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [r[0] for r in table.read().collect()] == ["04-01-2024"]


def test_history_latest_uses_real_dates(spark):
    hist = report(
        spark,
        [("12-31-2023", "Active on Site", 1.0), ("01-02-2024", "Active on Site", 2.0), ("02-30-2024", "x", 3.0)],
    )
    assert [r["date"] for r in H.history_latest(hist).collect()] == ["01-02-2024"]
