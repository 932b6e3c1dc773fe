"""Reference SQL (DuckDB dialect) for the report jobs, with the default parameters.

Tests run these statements over the same Parquet tables, registered as views
under their table names, and compare the results with the Spark jobs.
"""

from __future__ import annotations

PERIOD_START = "TIMESTAMPTZ '2023-12-01 00:00:00+00'"
PERIOD_END = "TIMESTAMPTZ '2024-04-30 00:00:00+00'"
CUTOFF = "TIMESTAMPTZ '2024-04-29 17:00:00+00'"

# First copy of every event: earliest ingested_at per event_id.
FIRST_COPIES_CTE = """
first_copies AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY ingested_at, occurred_at, metric_id, profile_id, value,
        message_id, attributed_message_id, attributed_flow_id, flow_id, bounce_type) AS rn
    FROM metric_events)
  WHERE rn = 1)"""

# Events of the report period with catalog names, blank dimensions and the UTC month.
PERIOD_EVENTS_CTE = f"""{FIRST_COPIES_CTE},
catalog_names AS (SELECT DISTINCT metric_id, name FROM metric_catalog),
period_events AS (
  SELECT c.name, e.event_id, e.metric_id, e.profile_id, e.occurred_at, e.value,
    coalesce(e.message_id, '') AS message_id,
    coalesce(e.attributed_message_id, '') AS attributed_message_id,
    coalesce(e.attributed_flow_id, '') AS attributed_flow_id,
    coalesce(e.flow_id, '') AS flow_id,
    coalesce(e.bounce_type, '') AS bounce_type,
    CAST(date_trunc('month', timezone('UTC', e.occurred_at)) AS DATE) AS month
  FROM first_copies e JOIN catalog_names c USING (metric_id)
  WHERE e.occurred_at >= {PERIOD_START} AND e.occurred_at < {PERIOD_END})"""

# Latest profiles row per person and its parsed consent instant.
CONSENT_AT = r"""CASE
  WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2}))') THEN try_cast(ts AS TIMESTAMPTZ)
  WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN timezone('Asia/Bangkok', try_cast(ts AS TIMESTAMP))
END"""

PROFILE_STATE_CTE = f"""
profile_state AS (
  SELECT profile_id, email, consent, consent_timestamp, has_marketing,
    {CONSENT_AT.replace('ts', 'consent_timestamp')} AS consent_at
  FROM (
    SELECT profile_id, email,
      subscriptions.email.marketing.consent AS consent,
      subscriptions.email.marketing.consent_timestamp AS consent_timestamp,
      subscriptions.email.marketing IS NOT NULL AS has_marketing,
      row_number() OVER (PARTITION BY profile_id ORDER BY updated DESC, page DESC) AS rn
    FROM profiles)
  WHERE rn = 1)"""


def _unique_sum(where: str, by: str) -> str:
    return (
        "(SELECT coalesce(sum(u), 0) FROM (SELECT count(DISTINCT profile_id) AS u FROM period_events "
        f"WHERE {where} GROUP BY metric_id, {by}, month))"
    )


def counters_cte(cutoff: str = CUTOFF) -> str:
    """Counter and KPI CTEs for a subscriber cutoff given as a SQL instant literal."""
    return f"""{PERIOD_EVENTS_CTE},
{PROFILE_STATE_CTE.strip()},
gates AS (
  SELECT
    count(*) FILTER (WHERE name = 'Unsubscribed from List') > 0 AS has_unsub,
    count(*) FILTER (WHERE name = 'Subscribed to List') > 0 AS has_sub
  FROM metric_catalog),
named_members AS (
  SELECT DISTINCT m.segment_id, m.profile_id
  FROM segment_members m JOIN segments s ON s.segment_id = m.segment_id
  WHERE s.name = 'All Subscribers Segment'),
raw_counters AS (
  SELECT
    (SELECT count(*) FROM period_events WHERE name = 'Received Email') AS delivered,
    {_unique_sum("name = 'Bounced Email'", "bounce_type")} AS bounced,
    (SELECT count(*) FROM period_events WHERE name = 'Marked Email as Spam') AS spam,
    (SELECT count(*) FROM period_events WHERE name = 'Dropped Email') AS dropped,
    {_unique_sum("name = 'Opened Email'", "message_id")} AS opened,
    {_unique_sum("name = 'Clicked Email'", "message_id")} AS clicked,
    (SELECT count(*) FROM profile_state WHERE consent = 'UNSUBSCRIBED') AS unsubscribed,
    {_unique_sum("name = 'Active on Site' AND attributed_message_id <> ''", "attributed_message_id")} AS active_on_site,
    {_unique_sum("name = 'Viewed Product' AND attributed_message_id <> ''", "attributed_message_id")} AS viewed_product,
    {_unique_sum("name = 'Placed Order' AND attributed_message_id <> ''", "attributed_message_id, attributed_flow_id")} AS attributed_buyers,
    (SELECT coalesce(sum(CAST(coalesce(value, 0) AS DECIMAL(18,2))), 0) FROM period_events WHERE name = 'Placed Order') AS total_revenue,
    (SELECT count(*) FROM period_events WHERE name = 'Placed Order') AS total_orders,
    {_unique_sum("name = 'Received Email'", "message_id")} AS delivered_unique,
    (SELECT coalesce(sum(CAST(coalesce(value, 0) AS DECIMAL(18,2))), 0) FROM period_events
      WHERE name = 'Placed Order' AND attributed_message_id <> '') AS attributed_revenue,
    (SELECT coalesce(sum(coalesce(profile_count, 0)), 0) FROM segments WHERE name = 'All Subscribers Segment') AS subscribers,
    (SELECT count(*) FROM named_members nm JOIN profile_state p USING (profile_id)
      WHERE p.consent = 'SUBSCRIBED' AND p.consent_at < {cutoff}) AS subscribers_before_cutoff),
counters AS (
  SELECT
    CAST(delivered AS BIGINT) AS delivered, CAST(bounced AS BIGINT) AS bounced,
    CAST(spam AS BIGINT) AS spam, CAST(dropped AS BIGINT) AS dropped,
    CAST(opened AS BIGINT) AS opened, CAST(clicked AS BIGINT) AS clicked,
    CAST(CASE WHEN has_unsub THEN unsubscribed ELSE 0 END AS BIGINT) AS unsubscribed,
    CAST(active_on_site AS BIGINT) AS active_on_site, CAST(viewed_product AS BIGINT) AS viewed_product,
    CAST(attributed_buyers AS BIGINT) AS attributed_buyers,
    CAST(total_revenue AS DECIMAL(18,2)) AS total_revenue, CAST(total_orders AS BIGINT) AS total_orders,
    CAST(delivered_unique AS BIGINT) AS delivered_unique,
    CAST(attributed_revenue AS DECIMAL(18,2)) AS attributed_revenue,
    CAST(CASE WHEN has_sub THEN subscribers ELSE 0 END AS BIGINT) AS subscribers,
    CAST(CASE WHEN has_sub THEN subscribers - subscribers_before_cutoff ELSE 0 END AS BIGINT) AS new_subscribers,
    CAST(CASE WHEN has_sub THEN subscribers_before_cutoff ELSE 0 END AS BIGINT) AS subscribers_before_cutoff
  FROM raw_counters, gates),
kpis AS (
  SELECT *,
    delivered + bounced + spam + dropped AS total_recipients,
    coalesce(opened::DOUBLE / nullif(delivered, 0) * 100, 0.0) AS open_rate,
    coalesce(clicked::DOUBLE / nullif(delivered, 0) * 100, 0.0) AS click_rate,
    coalesce(unsubscribed::DOUBLE / nullif(delivered + bounced + spam + dropped, 0) * 100, 0.0) AS unsubscribed_rate,
    coalesce(bounced::DOUBLE / nullif(delivered + bounced + spam + dropped, 0) * 100, 0.0) AS bounce_rate,
    coalesce(delivered::DOUBLE / nullif(delivered + bounced + spam + dropped, 0) * 100, 0.0) AS delivery_rate,
    coalesce(active_on_site::DOUBLE / nullif(delivered, 0) * 100, 0.0) AS active_on_site_rate,
    coalesce(viewed_product::DOUBLE / nullif(delivered, 0) * 100, 0.0) AS viewed_product_rate,
    coalesce(attributed_revenue::DOUBLE / nullif(delivered, 0), 0.0) AS revenue_per_email,
    coalesce(attributed_buyers::DOUBLE / nullif(delivered_unique, 0) * 100, 0.0) AS product_purchase_rate,
    coalesce(total_revenue::DOUBLE / nullif(total_orders, 0), 0.0) AS average_order_value
  FROM counters)"""


COUNTERS_CTE = counters_cte()

COUNTER_NAMES = [
    "delivered",
    "bounced",
    "spam",
    "dropped",
    "opened",
    "clicked",
    "unsubscribed",
    "active_on_site",
    "viewed_product",
    "attributed_buyers",
    "total_revenue",
    "total_orders",
    "delivered_unique",
    "attributed_revenue",
    "subscribers",
    "new_subscribers",
]

COUNTER_SUMMARY_SQL = f"WITH {COUNTERS_CTE.strip()}\nSELECT {', '.join(COUNTER_NAMES)} FROM counters"


def single_column_sql(column: str) -> str:
    """Reference SQL for one counter or KPI column of the report period."""
    return f"WITH {COUNTERS_CTE.strip()}\nSELECT {column} FROM kpis"


REPORT_COLUMNS = """date, title, open_rate, click_rate, unsubscribed_rate, bounce_rate, delivery_rate,
  conversion_rate, revenue_per_email, product_purchase_rate, average_order_value, new_subscribers, subscriber_counts"""


def report_rows_cte(label: str = "04-30-2024") -> str:
    """A ``report_rows`` CTE: the two report rows from ``kpis`` under the date ``label``."""
    return f"""report_rows AS (
SELECT '{label}' AS date, t.title, open_rate, click_rate, unsubscribed_rate, bounce_rate, delivery_rate,
  CASE WHEN t.title = 'Active on Site' THEN active_on_site_rate ELSE viewed_product_rate END AS conversion_rate,
  revenue_per_email, product_purchase_rate, average_order_value, new_subscribers, subscribers AS subscriber_counts
FROM kpis, (VALUES ('Active on Site'), ('Viewed Product')) AS t(title))"""


KPI_REPORT_SQL = f"WITH {COUNTERS_CTE.strip()},\n{report_rows_cte()}\nSELECT {REPORT_COLUMNS} FROM report_rows"
