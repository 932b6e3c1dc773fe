"""Consent-time text to instants, on made-up strings of every shape the export produces."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from inboxlens.functions.consent import parse_consent_time

UTC = timezone.utc

CASES = [
    ("2024-04-29T16:59:59+00:00", datetime(2024, 4, 29, 16, 59, 59, tzinfo=UTC)),
    ("2024-04-30T00:00:00+07:00", datetime(2024, 4, 29, 17, 0, tzinfo=UTC)),
    ("2024-04-29T12:00:00-05:00", datetime(2024, 4, 29, 17, 0, tzinfo=UTC)),
    ("2024-04-29T22:30:00+05:30", datetime(2024, 4, 29, 17, 0, tzinfo=UTC)),
    ("2024-04-29T17:00:00Z", datetime(2024, 4, 29, 17, 0, tzinfo=UTC)),
    ("2021-12-09T15:23:09.575291+00:00", datetime(2021, 12, 9, 15, 23, 9, 575291, tzinfo=UTC)),
    ("2024-04-30T00:00:00", datetime(2024, 4, 29, 17, 0, tzinfo=UTC)),
    ("2024-04-30", datetime(2024, 4, 29, 17, 0, tzinfo=UTC)),
    ("2024-04-30T00:00", datetime(2024, 4, 29, 17, 0, tzinfo=UTC)),
    ("2024", None),
    ("not a date", None),
    ("2024-02-30T00:00:00+00:00", None),
    ("2024-04-30T25:00:00Z", None),
    ("", None),
    (None, None),
]


def test_parse_consent_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = df.select("t", parse_consent_time(F.col("t"), "Asia/Bangkok").alias("at")).collect()
    for row, (_, want) in zip(got, CASES):
        have = row["at"]
        if want is None:
            assert have is None, row["t"]
        else:
            assert have is not None, row["t"]
            assert have.astimezone(UTC) == want, row["t"]
