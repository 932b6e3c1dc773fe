"""The customer jobs against their reference SQL, and on small made-up cases."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from inboxlens.operators import changes, consent_history, forecast
from inboxlens.plans import customers, customers_sql
from inboxlens.sources.tables import Tables
from inboxlens.sources.versioned import VersionedTable
from tests.compare import assert_same_rows

CASES = {
    "attribute_conversions": (customers.attribute_conversions, customers_sql.ATTRIBUTE_CONVERSIONS_SQL),
    "site_sessions": (customers.site_sessions, customers_sql.SITE_SESSIONS_SQL),
    "erase_deleted_people": (customers.erase_deleted_people, customers_sql.ERASE_DELETED_PEOPLE_SQL),
    "suppression_list": (customers.suppression_list, customers_sql.SUPPRESSION_LIST_SQL),
    "buyer_cohort_value": (customers.buyer_cohort_value, customers_sql.BUYER_COHORT_VALUE_SQL),
    "product_performance": (customers.product_performance, customers_sql.PRODUCT_PERFORMANCE_SQL),
    "email_frequency_effect": (customers.email_frequency_effect, customers_sql.EMAIL_FREQUENCY_EFFECT_SQL),
    "consent_history": (customers.consent_history, customers_sql.CONSENT_HISTORY_SQL),
    "bought_together": (customers.bought_together, customers_sql.BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(name, spark, sf001, duck_sf001):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_odd(name, spark, odd, duck_odd):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_order_forecast_finds_the_busiest_buyers(spark, sf001, duck_sf001):
    cutoff = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
    actual = duck_sf001.execute(
        f"""SELECT profile_id, count(*) FROM (SELECT event_id, any_value(profile_id) AS profile_id, min(occurred_at) AS t
          FROM metric_events WHERE metric_id IN (SELECT metric_id FROM metric_catalog WHERE name = 'Placed Order') GROUP BY 1)
        WHERE t >= {cutoff} AND t < {cutoff} + INTERVAL 720 HOUR GROUP BY 1"""
    ).fetchall()
    actual = dict(actual)
    busiest = duck_sf001.execute("SELECT profile_id FROM metric_events WHERE profile_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC LIMIT 1")
    left_out = busiest.fetchone()[0]
    rows = customers.order_forecast(spark, sf001).collect()
    people = duck_sf001.execute("SELECT count(DISTINCT profile_id) FROM profiles").fetchone()[0]
    assert len(rows) == len({r["profile_id"] for r in rows}) == people
    assert all(r["expected_orders"] >= 0 for r in rows)
    rows = sorted((r for r in rows if r["profile_id"] != left_out), key=lambda r: -r["expected_orders"])
    placed = [actual.get(r["profile_id"], 0) for r in rows]
    assert sum(placed[: len(rows) // 10]) >= 2 * sum(placed) / 10
    assert sum(placed) / 2 <= sum(r["expected_orders"] for r in rows) <= 2 * sum(placed)


def test_order_forecast_ignores_later_arrivals_and_knows_everyone(spark):
    # Made-up account: person 1 orders often, person 2 once, person 3 never; the rest arrives after the cutoff.
    day = lambda d: datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=d)
    order = lambda i, who, at, came: (i, "o", who, day(at), day(came))
    early = [order(i, 1, 8 * i, 8 * i) for i in range(10)] + [order(20, 2, 40, 41), order(20, 2, 40, 44), order(21, None, 41, 41)]
    late = [order(30 + i, 3, 50, 95 + i) for i in range(5)] + [order(20, 3, 40, 99)]
    catalog = spark.createDataFrame([("o", "Placed Order")] * 2, "metric_id string, name string")
    profiles = spark.createDataFrame([(i, day(0)) for i in (1, 2, 3, 3)], "profile_id long, created timestamp")
    schema = "event_id long, metric_id string, profile_id long, occurred_at timestamp, ingested_at timestamp"

    def expected(rows):
        found = forecast.order_forecast(spark.createDataFrame(rows, schema), catalog, profiles, day(90)).collect()
        return {r["profile_id"]: r["expected_orders"] for r in found}

    got = expected(early)
    assert got == expected(early + late)
    assert got[1] > got[2] > got[3] > 0
    assert expected([]) == {1: 0.0, 2: 0.0, 3: 0.0}


def test_consent_history_from_exports_in_any_order(spark, odd, duck_odd, tmp_path):
    profiles = Tables(spark, odd).profiles
    parts = [profiles.where(f"pmod(xxhash64(updated), 3) = {k}") for k in (2, 0, 1, 0)]
    history = VersionedTable(spark, str(tmp_path / "history"))
    for part in parts:
        consent_history.add_export(history, part)
    periods = consent_history.consent_periods(history.read(consent_history.VERSIONS))
    assert_same_rows(periods, duck_odd, customers_sql.CONSENT_HISTORY_SQL)


def _least_cost(counts: list[int]) -> float:
    """The cost of the best division, found by trying all of them."""
    n, penalty = len(counts), 2 * np.var(counts) * np.log(len(counts))
    costs = []
    for cuts in itertools.product([0, 1], repeat=n - 1):
        at = [0, *[i + 1 for i, c in enumerate(cuts) if c], n]
        costs.append(sum(np.var(counts[a:b]) * (b - a) + penalty for a, b in zip(at, at[1:])))
    return min(costs)


def test_runs_have_the_least_cost_of_all_divisions():
    random = np.random.default_rng(5)
    for _ in range(60):
        counts = (random.integers(0, 4, 10) + 9 * (np.arange(10) >= random.integers(0, 12))).tolist()
        runs = changes.best_runs(np.array(counts, float))
        assert [a for a, _ in runs] == [0, *[b for _, b in runs][:-1]] and runs[-1][1] == 10
        penalty = 2 * np.var(counts) * np.log(10)
        cost = sum(np.var(counts[a:b]) * (b - a) + penalty for a, b in runs)
        assert cost == pytest.approx(_least_cost(counts)) or len(set(counts)) == 1
    assert changes.best_runs(np.full(7, 3.0)) == [(0, 7)]
    assert changes.best_runs(np.ones(1)) == [(0, 1)]


def test_metric_changes_cover_every_day_and_event(spark, sf001, duck_sf001):
    rows = customers.metric_changes(spark, sf001).collect()
    first, last, events = duck_sf001.execute(
        """SELECT min(d), max(d), count(*) FROM (SELECT CAST(timezone('UTC', arg_min(occurred_at, ingested_at)) AS DATE) AS d
        FROM metric_events GROUP BY event_id)"""
    ).fetchone()
    assert sum(r["events"] for r in rows) == events
    for metric in {r["metric_id"] for r in rows}:
        own = sorted((r for r in rows if r["metric_id"] == metric), key=lambda r: r["first_day"])
        assert own[0]["first_day"] == first and own[-1]["last_day"] == last
        assert all(b["first_day"] - a["last_day"] == timedelta(days=1) for a, b in zip(own, own[1:]))
