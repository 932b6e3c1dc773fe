"""Reference SQL (DuckDB dialect) for the event jobs, with the default parameters."""

from __future__ import annotations

from inboxlens.plans.reporting_sql import FIRST_COPIES_CTE, PERIOD_EVENTS_CTE, PERIOD_END, PERIOD_START

_EVENT_COLUMNS = """event_id, metric_id, profile_id, occurred_at, value,
  coalesce(message_id, '') AS message_id, coalesce(attributed_message_id, '') AS attributed_message_id,
  coalesce(attributed_flow_id, '') AS attributed_flow_id, coalesce(flow_id, '') AS flow_id, bounce_type"""

FILTER_TIME_RANGE_SQL = f"""WITH {FIRST_COPIES_CTE.strip()}
SELECT {_EVENT_COLUMNS} FROM first_copies
WHERE occurred_at >= {PERIOD_START} AND occurred_at < {PERIOD_END}"""

# The default message is the one with the most deliveries in the report period.
FILTER_DIMENSION_SQL = f"""WITH {PERIOD_EVENTS_CTE.strip()},
top_message AS (
  SELECT message_id FROM period_events WHERE name = 'Received Email' AND message_id <> ''
  GROUP BY message_id ORDER BY count(*) DESC, message_id LIMIT 1)
SELECT event_id, metric_id, profile_id, occurred_at, value, message_id, attributed_message_id,
  attributed_flow_id, flow_id, bounce_type
FROM first_copies WHERE message_id = (SELECT message_id FROM top_message)"""

FILTER_ATTRIBUTED_SQL = f"""WITH {FIRST_COPIES_CTE.strip()}
SELECT {_EVENT_COLUMNS} FROM first_copies WHERE coalesce(attributed_message_id, '') <> ''"""

RESOLVE_METRIC_NAMES_SQL = f"""WITH {FIRST_COPIES_CTE.strip()},
catalog_names AS (SELECT DISTINCT metric_id, name FROM metric_catalog
  WHERE name IN ('Received Email', 'Opened Email', 'Clicked Email', 'Bounced Email', 'Dropped Email',
    'Marked Email as Spam', 'Viewed Product', 'Active on Site', 'Placed Order', 'Subscribed to List',
    'Unsubscribed from List'))
SELECT e.event_id, e.metric_id, c.name, e.profile_id, e.occurred_at
FROM first_copies e JOIN catalog_names c USING (metric_id)"""

RECENT_EVENTS_SQL = f"""WITH {FIRST_COPIES_CTE.strip()}
SELECT CAST(row_number() OVER (ORDER BY occurred_at DESC, event_id DESC) AS INTEGER) AS rank,
  event_id, metric_id, profile_id, occurred_at
FROM first_copies ORDER BY occurred_at DESC, event_id DESC LIMIT 50"""

LOCAL_DAY_CUTOFF_SQL = f"""WITH {FIRST_COPIES_CTE.strip()}
SELECT event_id, CAST(timezone('Asia/Bangkok', occurred_at) AS DATE) AS local_day,
  timezone('Asia/Bangkok', CAST(CAST(timezone('Asia/Bangkok', occurred_at) AS DATE) AS TIMESTAMP)) AS day_start
FROM first_copies"""

REPORT_DATE_LABEL_SQL = f"""WITH {FIRST_COPIES_CTE.strip()}
SELECT event_id, strftime(CAST(timezone('Asia/Bangkok', occurred_at) AS DATE), '%m-%d-%Y') AS label
FROM first_copies"""

METRIC_CATALOG_IDS_SQL = """SELECT DISTINCT metric_id, name, integration, created, updated FROM metric_catalog"""


def _cells(name: str, by: list[str], where: str = "TRUE") -> str:
    keys = ", ".join(by)
    return f"""WITH {PERIOD_EVENTS_CTE.strip()}
SELECT metric_id, {keys}, month, count(*) AS n, count(DISTINCT profile_id) AS people,
  CAST(sum(CAST(coalesce(value, 0) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM period_events WHERE name = '{name}' AND {where}
GROUP BY metric_id, {keys}, month"""


AGGREGATE_COUNT_SQL = f"SELECT metric_id, message_id, month, n FROM ({_cells('Received Email', ['message_id'])})"
AGGREGATE_UNIQUE_SQL = f"SELECT metric_id, message_id, month, people FROM ({_cells('Clicked Email', ['message_id'])})"
AGGREGATE_SUM_VALUE_SQL = f"SELECT metric_id, flow_id, month, total FROM ({_cells('Placed Order', ['flow_id'])})"
AGGREGATE_MULTI_DIMENSION_SQL = _cells(
    "Placed Order", ["attributed_message_id", "attributed_flow_id"], "attributed_message_id <> ''"
)

_MONTHS = ["2023-12-01", "2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]


def _series_array(measure: str) -> str:
    parts = [f"CAST(coalesce(sum({measure}) FILTER (WHERE month = DATE '{m}'), 0) AS BIGINT)" for m in _MONTHS]
    return "[" + ", ".join(parts) + "]"


AGGREGATE_SERIES_SQL = f"""SELECT metric_id, [message_id] AS dimensions,
  {_series_array('n')} AS monthly_count, {_series_array('people')} AS monthly_unique
FROM ({_cells('Received Email', ['message_id'])}) GROUP BY metric_id, message_id"""

EVENT_INGEST_SQL = f"""WITH known AS (
  SELECT * FROM metric_events WHERE metric_id IN (SELECT metric_id FROM metric_catalog)),
first_copies AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY ingested_at, occurred_at, metric_id, profile_id, value,
        message_id, attributed_message_id, attributed_flow_id, flow_id, bounce_type, properties) AS rn
    FROM known)
  WHERE rn = 1)
SELECT event_id, metric_id, profile_id, occurred_at, ingested_at, value,
  coalesce(message_id, '') AS message_id, coalesce(attributed_message_id, '') AS attributed_message_id,
  coalesce(attributed_flow_id, '') AS attributed_flow_id, coalesce(flow_id, '') AS flow_id, bounce_type,
  properties, CAST(date_trunc('month', timezone('UTC', occurred_at)) AS DATE) AS month
FROM first_copies"""
