"""Report jobs: counters, KPIs and the daily report rows from the exported tables.

Each job takes a session and the folder holding the exported Parquet tables
and returns a lazy DataFrame; the default :class:`ReportConfig` applies unless
a config is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.config import DEFAULT_CONFIG, ReportConfig
from inboxlens.operators import counters as C
from inboxlens.operators.report import KPI_COUNTERS, kpi_strings, report_display, report_rows, with_kpis
from inboxlens.schemas import CLEAN_EVENTS
from inboxlens.operators.ingest import ingest_events
from inboxlens.sources.tables import Tables
from inboxlens.sources.versioned import VersionedTable, fresh_folder


def counter_row(
    spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG, wanted: list[str] | None = None
) -> DataFrame:
    """All counters of the report period as one row (the sixteen plus the cutoff count and list gate).

    With ``wanted`` only what those counters need is read; the others are 0.
    """
    t = Tables(spark, root)
    return C.counter_row(t.events, t.catalog, t.profiles, t.segments, t.members, config, wanted=wanted)


def counter_summary_from_clean(
    spark: SparkSession, root: str, clean_path: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The sixteen counters from a clean month-partitioned event table (as written by the ingest jobs).

    The daily job over a long event history should read this table: copies are
    already removed, and only the report period's month partitions are scanned.
    """
    t = Tables(spark, root)
    events = spark.read.schema(CLEAN_EVENTS).parquet(clean_path)
    row = C.counter_row(events, t.catalog, t.profiles, t.segments, t.members, config, deduplicated=True)
    return row.select(*C.COUNTER_NAMES)


def counter_summary_via_clean_table(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily counters the way a large account runs them: ingest, then count from the clean table.

    The raw export is ingested once into a clean month-partitioned table (a new
    versioned table below the work folder); the counters then read only the
    period's partitions and need no copy removal.
    """
    t = Tables(spark, root)
    clean = VersionedTable(spark, fresh_folder(spark, "clean-events"))
    quarantine = VersionedTable(spark, fresh_folder(spark, "event-quarantine"))
    ingest_events(t.events, t.catalog, clean, quarantine)
    return counter_summary_from_clean(spark, root, clean.current(), config)


def counter_summary(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """All sixteen report counters as one row."""
    return counter_row(spark, root, config).select(*C.COUNTER_NAMES)


def kpis(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The counter row with total recipients and the ten rates."""
    return with_kpis(counter_row(spark, root, config))


def kpi_report(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The day's two report rows (one per conversion type)."""
    return report_rows(kpis(spark, root, config), config)


def kpi_report_from_clean(
    spark: SparkSession, root: str, clean_path: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The day's two report rows from a clean month-partitioned event table."""
    t = Tables(spark, root)
    events = spark.read.schema(CLEAN_EVENTS).parquet(clean_path)
    row = C.counter_row(events, t.catalog, t.profiles, t.segments, t.members, config, deduplicated=True)
    return report_rows(with_kpis(row), config)


def kpi_report_display(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The day's report as display text under title-case headers."""
    return report_display(kpi_report(spark, root, config))


def kpi_strings_row(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Twelve headline KPIs as strings in one row."""
    return kpi_strings(kpis(spark, root, config))


def _one_counter(name: str):
    def job(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
        return counter_row(spark, root, config, [name]).select(name)

    job.__name__ = name
    job.__doc__ = f"The ``{name}`` counter of the report period as one row."
    return job


def _one_kpi(name: str):
    def job(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
        return with_kpis(counter_row(spark, root, config, KPI_COUNTERS[name])).select(F.col(name))

    job.__name__ = name
    job.__doc__ = f"The ``{name}`` KPI of the report period as one row."
    return job


delivered = _one_counter("delivered")
delivered_unique = _one_counter("delivered_unique")
dropped = _one_counter("dropped")
spam = _one_counter("spam")
opened = _one_counter("opened")
clicked = _one_counter("clicked")
bounced = _one_counter("bounced")
viewed_product = _one_counter("viewed_product")
active_on_site = _one_counter("active_on_site")
attributed_revenue = _one_counter("attributed_revenue")
attributed_buyers = _one_counter("attributed_buyers")
total_orders = _one_counter("total_orders")
total_revenue = _one_counter("total_revenue")
unsubscribed = _one_counter("unsubscribed")
subscribers = _one_counter("subscribers")
subscribers_before_cutoff = _one_counter("subscribers_before_cutoff")
new_subscribers = _one_counter("new_subscribers")

total_recipients = _one_kpi("total_recipients")
open_rate = _one_kpi("open_rate")
click_rate = _one_kpi("click_rate")
unsubscribed_rate = _one_kpi("unsubscribed_rate")
bounce_rate = _one_kpi("bounce_rate")
delivery_rate = _one_kpi("delivery_rate")
active_on_site_rate = _one_kpi("active_on_site_rate")
viewed_product_rate = _one_kpi("viewed_product_rate")
revenue_per_email = _one_kpi("revenue_per_email")
product_purchase_rate = _one_kpi("product_purchase_rate")
average_order_value = _one_kpi("average_order_value")
