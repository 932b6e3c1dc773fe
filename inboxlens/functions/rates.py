"""KPI arithmetic: percentages and ratios that never fail on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, 0.0 when the denominator is 0.

    Money (decimal) is cast to double before dividing.
    """
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.coalesce(q, F.lit(0.0))


def rate(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as double (division first), 0.0 when the denominator is 0.

    Rates are never clamped: clicks over all messages divided by deliveries of
    one message can pass 100.
    """
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.coalesce(q * F.lit(100.0), F.lit(0.0))
