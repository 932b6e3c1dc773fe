"""Expected orders of each person, from a gamma-Poisson model of purchase rates.

A person orders at an own constant rate, and rates differ between people as a
gamma distribution. Someone with ``n`` orders in ``t`` days is then expected to
place ``(n + shape) / (t + scale)`` orders a day: close to the own average after
many orders, and close to everyone's after few. Shape and scale are fitted by
maximum likelihood. That needs only the number of people for each pair of
orders and days, which Spark counts.
"""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.config import MetricNames
from inboxlens.functions.timecols import MICROS_PER_DAY, instant
from inboxlens.operators.catalog import type_flags
from inboxlens.operators.events import first_copies_of_types

# Steps of the search for the shape; each narrows the range to a quarter.
SEARCH_STEPS = 12


def _scale(shape: float, orders: np.ndarray, days: np.ndarray, people: np.ndarray) -> float:
    """The most likely scale for a given shape, by bisection on a falling condition."""
    low, high = 1e-6, 1e9
    for _ in range(80):
        scale = math.sqrt(low * high)
        slope = (people * (shape / scale - (shape + orders) / (days + scale))).sum()
        low, high = (scale, high) if slope > 0 else (low, scale)
    return math.sqrt(low * high)


def fit_rates(orders: np.ndarray, days: np.ndarray, people: np.ndarray) -> tuple[float, float]:
    """Shape and scale (in days) of the rates; row ``i`` stands for ``people[i]`` people with ``orders[i]`` in ``days[i]``."""

    def likelihood(log_shape: float) -> float:
        shape = math.exp(log_shape)
        scale = _scale(shape, orders, days, people)
        seen = np.array([math.lgamma(shape + n) for n in orders]) - math.lgamma(shape)
        terms = seen + shape * np.log(scale / (days + scale)) - orders * np.log(days + scale)
        return float((people * terms).sum())

    low, high = math.log(1e-4), math.log(1e4)
    for _ in range(SEARCH_STEPS):
        points = np.linspace(low, high, 9)
        best = int(np.argmax([likelihood(p) for p in points]))
        low, high = points[max(best - 1, 0)], points[min(best + 1, 8)]
    shape = math.exp((low + high) / 2)
    return shape, _scale(shape, orders, days, people)


def order_forecast(
    events: DataFrame,
    catalog: DataFrame,
    profiles: DataFrame,
    cutoff: datetime,
    days: float = 30,
    names: MetricNames = MetricNames(),
) -> DataFrame:
    """Expected orders of every person of ``profiles`` in the ``days`` after ``cutoff``.

    Only events that had arrived before ``cutoff`` are used. A person is
    observed from the account's first known order on, or from the day they were
    added if that is later and they had not ordered before. Without any known
    order everyone is expected to place none.
    """
    flags = type_flags(catalog, {"is_order": [names.placed_order]})
    known = events.where(F.col("ingested_at") < instant(cutoff))
    orders = first_copies_of_types(known, flags, ["event_id", "metric_id", "profile_id", "occurred_at"])
    per_person = orders.where("profile_id is not null").groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("occurred_at").alias("first_order")
    )
    people = profiles.groupBy("profile_id").agg(F.min("created").alias("created")).join(per_person, "profile_id", "left")
    opened = orders.agg(F.min("occurred_at").alias("opened")).scalar()
    seen_from = F.greatest(opened, F.least("created", "first_order"))
    observed = (F.unix_micros(instant(cutoff)) - F.unix_micros(seen_from)) / F.lit(MICROS_PER_DAY)
    counted = people.select(
        "profile_id",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.greatest(F.ceil(observed), F.lit(0)).cast("double").alias("observed"),
    )
    table = counted.groupBy("orders", "observed").agg(F.count(F.lit(1)).alias("people")).toPandas()
    if not table["orders"].sum():
        return counted.select("profile_id", F.lit(0.0).alias("expected_orders"))
    shape, scale = fit_rates(*[table[c].to_numpy(float) for c in ("orders", "observed", "people")])
    rate = (F.col("orders") + F.lit(shape)) / (F.col("observed") + F.lit(scale))
    return counted.select("profile_id", (rate * F.lit(float(days))).alias("expected_orders"))
