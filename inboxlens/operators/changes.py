"""Days on which an event type's daily number of events shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.timecols import local_date
from inboxlens.operators.events import first_copies

RUNS = "metric_id string, first_day date, last_day date, events long, events_per_day double"


def best_runs(counts: np.ndarray) -> list[tuple[int, int]]:
    """The division of a series into runs ``[a, b)`` with the least cost.

    The cost of a run is the sum of squared differences from its mean, plus
    ``2 * variance * ln(length of the series)``. The best division of the first
    ``b`` values ends in some run ``[a, b)`` after the best division of the first
    ``a``. A start ``a`` that is already worse than the best division without a
    further run can't win later and is dropped, which keeps few candidates in
    series that do shift.
    """
    n = len(counts)
    centred = counts - counts.mean()
    if not centred.any():
        return [(0, n)]
    penalty = 2 * (centred**2).mean() * np.log(n)
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    best, start = np.zeros(n + 1), np.zeros(n + 1, int)
    open_starts = np.zeros(1, int)
    for end in range(1, n + 1):
        spread = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        cost = best[open_starts] + spread
        least = int(np.argmin(cost))
        best[end], start[end] = cost[least] + penalty, open_starts[least]
        open_starts = np.append(open_starts[cost <= best[end]], end)
    runs, end = [], n
    while end:
        runs.append((int(start[end]), end))
        end = int(start[end])
    return runs[::-1]


def metric_changes(events: DataFrame) -> DataFrame:
    """Runs of days with a steady daily number, for each event type; a run's first day is a shift.

    Spark counts the events of each type and day. Only those counts, one for
    each day of the table's period, come together for a type.
    """
    found = first_copies(events.select("event_id", "ingested_at", "metric_id", "occurred_at"), ["metric_id", "occurred_at"])
    daily = found.groupBy("metric_id", local_date(F.col("occurred_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first, last = (daily.agg(f("day")).scalar() for f in (F.min, F.max))

    def runs(table: pd.DataFrame) -> pd.DataFrame:
        opened, closed = table["opened"].iloc[0], table["closed"].iloc[0]
        counts = np.zeros((closed - opened).days + 1)
        counts[[(d - opened).days for d in table["day"]]] = table["n"]
        day = lambda k: opened + pd.Timedelta(days=k).to_pytimedelta()
        rows = [
            (table["metric_id"].iloc[0], day(a), day(b - 1), int(counts[a:b].sum()), float(counts[a:b].mean()))
            for a, b in best_runs(counts)
        ]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in RUNS.split(", ")])

    return daily.withColumns({"opened": first, "closed": last}).groupBy("metric_id").applyInPandas(runs, RUNS)
