"""Reference SQL (DuckDB dialect) for the analysis jobs, with the default parameters."""

from __future__ import annotations

from inboxlens.plans.reporting_sql import FIRST_COPIES_CTE, PERIOD_EVENTS_CTE, PERIOD_END, PERIOD_START, PROFILE_STATE_CTE


def _rate(a: str, b: str) -> str:
    return f"coalesce(({a})::DOUBLE / nullif({b}, 0) * 100, 0.0)"


def _ratio(a: str, b: str) -> str:
    return f"coalesce(({a})::DOUBLE / nullif({b}, 0), 0.0)"


_MONEY = "CAST(coalesce(value, 0) AS DECIMAL(18,2))"

MESSAGE_PERFORMANCE_SQL = f"""WITH {PERIOD_EVENTS_CTE.strip()},
cells AS (
  SELECT name, metric_id, message_id, month, count(*) AS n, count(DISTINCT profile_id) AS people
  FROM period_events
  WHERE message_id <> '' AND name IN ('Received Email', 'Opened Email', 'Clicked Email', 'Bounced Email')
  GROUP BY ALL),
per AS (
  SELECT message_id, month,
    CAST(coalesce(sum(n) FILTER (WHERE name = 'Received Email'), 0) AS BIGINT) AS delivered,
    CAST(coalesce(sum(people) FILTER (WHERE name = 'Opened Email'), 0) AS BIGINT) AS openers,
    CAST(coalesce(sum(people) FILTER (WHERE name = 'Clicked Email'), 0) AS BIGINT) AS clickers,
    CAST(coalesce(sum(people) FILTER (WHERE name = 'Bounced Email'), 0) AS BIGINT) AS bouncers
  FROM cells GROUP BY ALL)
SELECT *, {_rate('openers', 'delivered')} AS open_rate, {_rate('clickers', 'delivered')} AS click_rate FROM per"""

FLOW_REVENUE_SQL = f"""WITH {PERIOD_EVENTS_CTE.strip()},
per AS (
  SELECT attributed_flow_id, count(*) AS orders, count(DISTINCT profile_id) AS buyers,
    CAST(sum({_MONEY}) AS DECIMAL(18,2)) AS revenue
  FROM period_events WHERE name = 'Placed Order' AND attributed_message_id <> '' GROUP BY 1)
SELECT *, {_ratio('revenue', 'orders')} AS average_order_value FROM per"""

MONTHLY_KPIS_SQL = f"""WITH {PERIOD_EVENTS_CTE.strip()},
months AS (SELECT CAST(m AS DATE) AS month
  FROM generate_series(DATE '2023-12-01', DATE '2024-04-01', INTERVAL 1 MONTH) AS g(m)),
uniq AS (
  SELECT name, month, count(DISTINCT profile_id) AS u FROM period_events
  WHERE name IN ('Opened Email', 'Clicked Email') GROUP BY name, metric_id, message_id, month),
per AS (
  SELECT m.month,
    (SELECT count(*) FROM period_events e WHERE e.month = m.month AND e.name = 'Received Email') AS delivered,
    (SELECT coalesce(sum(u), 0) FROM uniq WHERE uniq.month = m.month AND name = 'Opened Email') AS opened,
    (SELECT coalesce(sum(u), 0) FROM uniq WHERE uniq.month = m.month AND name = 'Clicked Email') AS clicked,
    (SELECT count(*) FROM period_events e WHERE e.month = m.month AND e.name = 'Placed Order') AS total_orders,
    (SELECT CAST(coalesce(sum({_MONEY}), 0) AS DECIMAL(18,2)) FROM period_events e
      WHERE e.month = m.month AND e.name = 'Placed Order') AS total_revenue
  FROM months m)
SELECT month, CAST(delivered AS BIGINT) AS delivered, CAST(opened AS BIGINT) AS opened,
  CAST(clicked AS BIGINT) AS clicked, CAST(total_orders AS BIGINT) AS total_orders, total_revenue,
  {_rate('opened', 'delivered')} AS open_rate, {_rate('clicked', 'delivered')} AS click_rate,
  {_ratio('total_revenue', 'total_orders')} AS average_order_value
FROM per"""

BOUNCE_BREAKDOWN_SQL = f"""WITH {PERIOD_EVENTS_CTE.strip()}
SELECT month, bounce_type, count(*) AS events, count(DISTINCT profile_id) AS people
FROM period_events WHERE name = 'Bounced Email' GROUP BY 1, 2"""

EMAIL_FUNNEL_SQL = f"""WITH {PERIOD_EVENTS_CTE.strip()},
staged AS (
  SELECT CASE WHEN name = 'Placed Order' THEN attributed_message_id ELSE message_id END AS message_id,
    name, profile_id
  FROM period_events
  WHERE profile_id IS NOT NULL
    AND name IN ('Received Email', 'Opened Email', 'Clicked Email', 'Placed Order'))
SELECT message_id,
  count(DISTINCT profile_id) FILTER (WHERE name = 'Received Email') AS received,
  count(DISTINCT profile_id) FILTER (WHERE name = 'Opened Email') AS opened,
  count(DISTINCT profile_id) FILTER (WHERE name = 'Clicked Email') AS clicked,
  count(DISTINCT profile_id) FILTER (WHERE name = 'Placed Order') AS buyers
FROM staged WHERE message_id <> '' GROUP BY 1"""

PROFILE_ENGAGEMENT_SQL = f"""WITH {FIRST_COPIES_CTE.strip()},
catalog_names AS (SELECT DISTINCT metric_id, name FROM metric_catalog
  WHERE name IN ('Received Email', 'Opened Email', 'Clicked Email', 'Placed Order')),
ranged AS (
  SELECT e.*, c.name FROM first_copies e LEFT JOIN catalog_names c USING (metric_id)
  WHERE e.occurred_at >= {PERIOD_START} AND e.occurred_at < {PERIOD_END} AND e.profile_id IS NOT NULL)
SELECT profile_id,
  count(*) FILTER (WHERE name = 'Received Email') AS received,
  count(*) FILTER (WHERE name = 'Opened Email') AS opened,
  count(*) FILTER (WHERE name = 'Clicked Email') AS clicked,
  count(*) FILTER (WHERE name = 'Placed Order') AS orders,
  CAST(coalesce(sum({_MONEY}) FILTER (WHERE name = 'Placed Order'), 0) AS DECIMAL(18,2)) AS revenue,
  max(occurred_at) AS last_event_at
FROM ranged GROUP BY 1"""

DOMAIN_DELIVERABILITY_SQL = f"""WITH {PERIOD_EVENTS_CTE.strip()},
{PROFILE_STATE_CTE.strip()},
domains AS (
  SELECT profile_id, CASE WHEN contains(email, '@') THEN lower(trim(split_part(email, '@', -1))) END AS domain
  FROM profile_state),
per AS (
  SELECT d.domain, count(*) FILTER (WHERE e.name = 'Received Email') AS delivered,
    count(*) FILTER (WHERE e.name = 'Bounced Email') AS bounced
  FROM period_events e LEFT JOIN domains d ON d.profile_id = e.profile_id
  WHERE e.name IN ('Received Email', 'Bounced Email') GROUP BY 1)
SELECT domain, delivered, bounced, {_rate('bounced', 'delivered + bounced')} AS bounce_share FROM per"""

_ARRIVALS = """arrivals AS (
  SELECT event_id, arg_min(occurred_at, ingested_at) AS occurred_at, min(ingested_at) AS arrived_at
  FROM metric_events GROUP BY event_id)"""

LATE_EVENT_AUDIT_SQL = f"""WITH {_ARRIVALS},
m AS (SELECT *, CAST(date_trunc('month', timezone('UTC', occurred_at)) AS DATE) AS month FROM arrivals)
SELECT month, count(*) AS events,
  count(*) FILTER (WHERE arrived_at >= timezone('UTC', CAST(month + INTERVAL 1 MONTH AS TIMESTAMP))) AS late,
  max(CAST(floor((epoch_us(arrived_at) - epoch_us(occurred_at)) / 1000000) AS BIGINT)) AS max_lag_seconds
FROM m GROUP BY 1"""

LATE_MONTH_RECOMPUTE_SQL = f"""WITH {_ARRIVALS}
SELECT CAST(date_trunc('month', timezone('UTC', occurred_at)) AS DATE) AS month, count(*) AS arrived
FROM arrivals WHERE arrived_at > TIMESTAMPTZ '2024-04-30 00:00:00+00' GROUP BY 1"""

DUPLICATE_EVENT_AUDIT_SQL = """WITH d AS (SELECT *, count(*) AS copies FROM metric_events GROUP BY ALL)
SELECT metric_id, CAST(sum(copies) AS BIGINT) AS stored_rows, count(DISTINCT event_id) AS events,
  CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
  CAST(count(*) - count(DISTINCT event_id) AS BIGINT) AS redeliveries
FROM d GROUP BY 1"""
