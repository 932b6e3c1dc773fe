"""Analysis jobs: message, flow, month, person and domain views, audits and approximations."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from inboxlens.config import DEFAULT_CONFIG, ReportConfig
from inboxlens.operators import approx as X
from inboxlens.operators import insights as I
from inboxlens.operators.counters import COUNTER_NAMES, counter_row
from inboxlens.operators.reconcile import reconcile_aggregates as reconcile
from inboxlens.sources.tables import Tables

LAST_RUN = datetime(2024, 4, 30, tzinfo=timezone.utc)


def message_performance(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per campaign message and month: deliveries, distinct openers, clickers and bouncers, open and click rates."""
    t = Tables(spark, root)
    return I.message_performance(t.events, t.catalog, config)


def flow_revenue(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per automation flow: attributed orders, distinct buyers, revenue and average order value."""
    t = Tables(spark, root)
    return I.flow_revenue(t.events, t.catalog, config)


def monthly_kpis(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per report month: event counters and email rates within that month, months without events included."""
    t = Tables(spark, root)
    return I.monthly_kpis(t.events, t.catalog, config)


def bounce_breakdown(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month and bounce type: bounce events and distinct bounced people."""
    t = Tables(spark, root)
    return I.bounce_breakdown(t.events, t.catalog, config)


def email_funnel(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per message over the period: distinct recipients, openers, clickers and attributed buyers."""
    t = Tables(spark, root)
    return I.email_funnel(t.events, t.catalog, config)


def profile_engagement(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per person: emails received, opened and clicked, orders, revenue and last activity in the period."""
    t = Tables(spark, root)
    return I.profile_engagement(t.events, t.catalog, config)


def domain_deliverability(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per recipient email domain: delivered and bounced emails and the bounced share."""
    t = Tables(spark, root)
    return I.domain_deliverability(t.events, t.catalog, t.profiles, config)


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per month of occurrence: events, events that arrived after the month closed, longest arrival lag."""
    return I.late_event_audit(Tables(spark, root).events)


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per event type id: stored rows, distinct events, exact repeats and redeliveries."""
    return I.duplicate_event_audit(Tables(spark, root).events)


def late_month_recompute(spark: SparkSession, root: str, last_run: datetime = LAST_RUN) -> DataFrame:
    """Months whose cells are stale because events arrived after ``last_run``."""
    return I.late_month_recompute(Tables(spark, root).events, last_run)


def reconcile_aggregates(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored aggregate numbers that disagree with cells recomputed from the events."""
    t = Tables(spark, root)
    return reconcile(t.aggregate_responses, t.events, t.catalog, config)


def approx_unique_cells(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per event type, message and month: exact events and estimated distinct people."""
    t = Tables(spark, root)
    return X.approx_unique_cells(t.events, t.catalog, config)


def approx_order_value_quantiles(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per attributed flow: exact order count and approximate median and 90th percentile of order value."""
    t = Tables(spark, root)
    return X.approx_order_value_quantiles(t.events, t.catalog, config)


def approx_counter_summary(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The sixteen counters with per-cell distinct counts estimated by HyperLogLog++."""
    t = Tables(spark, root)
    row = counter_row(t.events, t.catalog, t.profiles, t.segments, t.members, config, approximate=True)
    return row.select(*COUNTER_NAMES)
