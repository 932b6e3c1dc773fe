"""The history upsert against a plain-Python model of the merge, on random small histories."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from inboxlens.operators.history import deduplicate, upsert
from inboxlens.schemas import REPORT

DATES = st.sampled_from(["04-01-2024", "04-02-2024", "04-03-2024", None])
TITLES = st.sampled_from(["Active on Site", "Viewed Product"])
RATES = st.sampled_from([0.0, 1.5, 50.0])
ROW = st.tuples(DATES, TITLES, RATES)


def full(row):
    return (row[0], row[1], row[2]) + (None,) * 10


def model(target, source):
    src = {}
    for r in source:
        src.setdefault((r[0], r[1]), r)
    out = []
    for r in target:
        key = (r[0], r[1])
        out.append(src[key] if None not in key and key in src else r)
    stored = {(r[0], r[1]) for r in target if None not in (r[0], r[1])}
    out += [r for r in dict.fromkeys(source) if (r[0], r[1]) not in stored or None in (r[0], r[1])]
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    target=st.lists(ROW, max_size=6),
    source=st.lists(ROW, max_size=3, unique_by=lambda r: (r[0], r[1])),
)
def test_upsert_matches_model(spark, target, source):
    t = [full(r) for r in target]
    s = [full(r) for r in source]
    got = upsert(spark.createDataFrame(t, REPORT), spark.createDataFrame(s, REPORT)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == model(t, s)
    deduped = deduplicate(spark.createDataFrame(t, REPORT)).collect()
    assert sorted((tuple(r) for r in deduped), key=repr) == sorted(set(t), key=repr)
