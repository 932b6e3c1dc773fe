"""Explicit schemas of the exported tables and of the report history."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


METRIC_EVENTS = _s(
    ("event_id", LongType()),
    ("metric_id", StringType()),
    ("profile_id", LongType()),
    ("occurred_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("value", DoubleType()),
    ("message_id", StringType()),
    ("attributed_message_id", StringType()),
    ("attributed_flow_id", StringType()),
    ("flow_id", StringType()),
    ("bounce_type", StringType()),
    ("properties", StringType()),
)

METRIC_CATALOG = _s(
    ("metric_id", StringType()),
    ("name", StringType()),
    ("integration", StringType()),
    ("created", TimestampType()),
    ("updated", TimestampType()),
    ("page", IntegerType()),
)

MARKETING_CONSENT = _s(
    ("consent", StringType()),
    ("consent_timestamp", StringType()),
    ("method", StringType()),
)

PROFILES = _s(
    ("profile_id", LongType()),
    ("email", StringType()),
    ("created", TimestampType()),
    ("updated", TimestampType()),
    ("subscriptions", _s(("email", _s(("marketing", MARKETING_CONSENT))))),
    ("page", IntegerType()),
)

SEGMENTS = _s(
    ("segment_id", StringType()),
    ("name", StringType()),
    ("profile_count", LongType()),
    ("created", TimestampType()),
    ("updated", TimestampType()),
)

SEGMENT_MEMBERS = _s(
    ("segment_id", StringType()),
    ("profile_id", LongType()),
    ("fetched_at", TimestampType()),
)

AGGREGATE_RESPONSES = _s(
    ("response_id", LongType()),
    ("metric_id", StringType()),
    ("requested_at", TimestampType()),
    ("request", StringType()),
    ("body", StringType()),
)

TIMELINES = _s(
    ("timeline_id", LongType()),
    ("metric_id", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

# The daily report in its declared column order.
REPORT = _s(
    ("date", StringType()),
    ("title", StringType()),
    ("open_rate", DoubleType()),
    ("click_rate", DoubleType()),
    ("unsubscribed_rate", DoubleType()),
    ("bounce_rate", DoubleType()),
    ("delivery_rate", DoubleType()),
    ("conversion_rate", DoubleType()),
    ("revenue_per_email", DoubleType()),
    ("product_purchase_rate", DoubleType()),
    ("average_order_value", DoubleType()),
    ("new_subscribers", LongType()),
    ("subscriber_counts", LongType()),
)
REPORT_KEYS = ["date", "title"]
REPORT_VALUES = [f.name for f in REPORT.fields if f.name not in REPORT_KEYS]

# Clean event table written by the ingest jobs.
CLEAN_EVENTS = _s(
    *[(f.name, f.dataType) for f in METRIC_EVENTS.fields],
    ("month", DateType()),
)

QUARANTINE = _s(
    *[(f.name, f.dataType) for f in METRIC_EVENTS.fields],
    ("reason", StringType()),
)

# The sixteen report counters, in the order of the counter row.
COUNTERS = _s(
    ("delivered", LongType()),
    ("bounced", LongType()),
    ("spam", LongType()),
    ("dropped", LongType()),
    ("opened", LongType()),
    ("clicked", LongType()),
    ("unsubscribed", LongType()),
    ("active_on_site", LongType()),
    ("viewed_product", LongType()),
    ("attributed_buyers", LongType()),
    ("total_revenue", MONEY),
    ("total_orders", LongType()),
    ("delivered_unique", LongType()),
    ("attributed_revenue", MONEY),
    ("subscribers", LongType()),
    ("new_subscribers", LongType()),
)

# JSON documents stored as text.
AGGREGATE_REPLY = _s(
    (
        "data",
        _s(
            (
                "attributes",
                _s(
                    ("dates", ArrayType(StringType())),
                    (
                        "data",
                        ArrayType(
                            _s(
                                ("dimensions", ArrayType(StringType())),
                                ("measurements", MapType(StringType(), ArrayType(DoubleType()))),
                            )
                        ),
                    ),
                ),
            ),
        ),
    ),
    ("errors", ArrayType(StringType())),
)

AGGREGATE_REQUEST = _s(
    ("by", ArrayType(StringType())),
    ("measurements", ArrayType(StringType())),
    ("interval", StringType()),
    ("filter", ArrayType(StringType())),
)

TIMELINE_BODY = _s(
    ("count", LongType()),
    (
        "data",
        ArrayType(
            _s(
                ("statistic_id", StringType()),
                ("timestamp", LongType()),
                ("conversion_count", LongType()),
            )
        ),
    ),
)

# Paged exports: a page envelope with a data list and a next-page cursor.
CATALOG_PAGE = _s(
    ("data", ArrayType(_s(("id", StringType()), ("attributes", _s(("name", StringType())))))),
    ("links", _s(("next", StringType()))),
)

PROFILE_PAGE = _s(
    (
        "data",
        ArrayType(
            _s(
                ("id", StringType()),
                ("attributes", _s(("subscriptions", PROFILES["subscriptions"].dataType))),
            )
        ),
    ),
    ("links", _s(("next", StringType()))),
)

SEGMENT_DETAIL = _s(
    ("data", _s(("id", StringType()), ("attributes", _s(("name", StringType()), ("profile_count", LongType()))))),
)

TABLE_SCHEMAS = {
    "metric_events": METRIC_EVENTS,
    "metric_catalog": METRIC_CATALOG,
    "profiles": PROFILES,
    "segments": SEGMENTS,
    "segment_members": SEGMENT_MEMBERS,
    "aggregate_responses": AGGREGATE_RESPONSES,
    "timelines": TIMELINES,
}

__all__ = [
    "AGGREGATE_REPLY",
    "AGGREGATE_REQUEST",
    "AGGREGATE_RESPONSES",
    "CATALOG_PAGE",
    "CLEAN_EVENTS",
    "COUNTERS",
    "METRIC_CATALOG",
    "METRIC_EVENTS",
    "MONEY",
    "PROFILES",
    "PROFILE_PAGE",
    "QUARANTINE",
    "REPORT",
    "REPORT_KEYS",
    "REPORT_VALUES",
    "SEGMENTS",
    "SEGMENT_DETAIL",
    "SEGMENT_MEMBERS",
    "TABLE_SCHEMAS",
    "TIMELINES",
    "TIMELINE_BODY",
]
