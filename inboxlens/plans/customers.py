"""Jobs about what people do and buy: attribution, visits, products, cohorts, forecasts and consent."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from inboxlens.config import DEFAULT_CONFIG, ReportConfig
from inboxlens.operators import changes, consent_history as consent, forecast, journeys, people, products
from inboxlens.schemas import METRIC_EVENTS
from inboxlens.sources.tables import Tables
from inboxlens.sources.versioned import VersionedTable, fresh_folder

FORECAST_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def attribute_conversions(spark: SparkSession, root: str, window_days: float = 5) -> DataFrame:
    """Every order, product view and site visit with the email its person last opened or clicked."""
    t = Tables(spark, root)
    return journeys.attribute_conversions(t.events, t.catalog, window_days)


def site_sessions(spark: SparkSession, root: str, gap_minutes: float = 30) -> DataFrame:
    """Each person's visits of the site, with the email that brought them and what they ordered."""
    t = Tables(spark, root)
    return journeys.site_sessions(t.events, t.catalog, gap_minutes)


def order_forecast(
    spark: SparkSession, root: str, cutoff: datetime = FORECAST_CUTOFF, days: float = 30
) -> DataFrame:
    """Expected orders of every person in the days after ``cutoff``."""
    t = Tables(spark, root)
    return forecast.order_forecast(t.events, t.catalog, t.profiles, cutoff, days)


def erase_deleted_people(spark: SparkSession, root: str) -> DataFrame:
    """The event table rewritten without personal traces of people whose profile is gone."""
    t = Tables(spark, root)
    target = VersionedTable(spark, fresh_folder(spark, "erased-events"))
    people.erase_deleted_people(t.events, t.profiles, target)
    return target.read(METRIC_EVENTS)


def suppression_list(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that must not be mailed again, with the reasons."""
    t = Tables(spark, root)
    return people.suppression_list(t.events, t.catalog, t.profiles)


def buyer_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order and later month: returning buyers and what they have spent."""
    t = Tables(spark, root)
    return people.buyer_cohort_value(t.events, t.catalog)


def product_performance(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product: viewers, buyers, and the share of viewers who bought."""
    t = Tables(spark, root)
    return products.product_performance(t.events, t.catalog, config)


def bought_together(
    spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG, min_orders: int = 2
) -> DataFrame:
    """Pairs of products that are ordered together."""
    t = Tables(spark, root)
    return products.bought_together(t.events, t.catalog, config, min_orders)


def metric_changes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days between which an event type's daily number shifts."""
    return changes.metric_changes(Tables(spark, root).events)


def email_frequency_effect(spark: SparkSession, root: str) -> DataFrame:
    """Open and opt-out rates by how many emails the person got that week."""
    t = Tables(spark, root)
    return journeys.email_frequency_effect(t.events, t.catalog)


def consent_history(spark: SparkSession, root: str) -> DataFrame:
    """Each person's marketing consent over time, from a new history table that holds one export."""
    history = VersionedTable(spark, fresh_folder(spark, "consent-versions"))
    consent.add_export(history, Tables(spark, root).profiles)
    return consent.consent_periods(history.read(consent.VERSIONS))
