"""inboxlens: email-marketing analytics on Spark.

From exported event, profile and segment tables it computes monthly event
cells, the sixteen campaign counters, the derived KPIs and the two-row daily
report, and upserts that report into a versioned history table.
"""

from inboxlens.config import DEFAULT_CONFIG, MetricNames, ReportConfig

__all__ = ["DEFAULT_CONFIG", "MetricNames", "ReportConfig"]
