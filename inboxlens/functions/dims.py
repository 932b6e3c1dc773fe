"""Event dimension columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id dimensions of an event; '' and null both mean "none".
ID_DIMENSIONS = ["message_id", "attributed_message_id", "attributed_flow_id", "flow_id"]
DIMENSIONS = ID_DIMENSIONS + ["bounce_type"]


def blank_if_null(c: str | Column) -> Column:
    """The column with null turned into ``''``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(""))
