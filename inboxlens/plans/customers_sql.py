"""Reference SQL (DuckDB dialect) for the customer jobs, with the default parameters."""

from __future__ import annotations

from inboxlens.plans.reporting_sql import FIRST_COPIES_CTE, PERIOD_END, PERIOD_START

_NAMED = f"""{FIRST_COPIES_CTE},
named AS (SELECT e.*, c.name FROM first_copies e JOIN (SELECT DISTINCT metric_id, name FROM metric_catalog) c USING (metric_id))"""
_ITEMS = """CASE WHEN json_valid(properties) AND json_type(properties, '$.ItemNames') = 'ARRAY'
  THEN list_distinct([x ->> '$' FOR x IN CAST(json_extract(properties, '$.ItemNames') AS JSON[]) IF json_type(x) = 'VARCHAR'])
  ELSE [] END"""
_MONEY = "CAST(coalesce(value, 0) AS DECIMAL(18,2))"

ATTRIBUTE_CONVERSIONS_SQL = f"""WITH {_NAMED.strip()},
conversions AS (SELECT * FROM named WHERE name IN ('Placed Order', 'Viewed Product', 'Active on Site')),
touches AS (SELECT * FROM named WHERE name IN ('Opened Email', 'Clicked Email') AND message_id <> '' AND profile_id IS NOT NULL),
pairs AS (
  SELECT c.event_id, arg_max(t, (t.occurred_at, t.event_id)) AS t
  FROM conversions c JOIN touches t ON t.profile_id = c.profile_id
    AND t.occurred_at BETWEEN c.occurred_at - INTERVAL 120 HOUR AND c.occurred_at
  GROUP BY 1)
SELECT c.event_id, c.metric_id, c.profile_id, c.occurred_at, c.value, p.t.event_id AS touch_event_id,
  coalesce(p.t.message_id, '') AS attributed_message_id, coalesce(p.t.flow_id, '') AS attributed_flow_id
FROM conversions c LEFT JOIN pairs p USING (event_id)"""

SITE_SESSIONS_SQL = f"""WITH {_NAMED.strip()},
site AS (
  SELECT *, coalesce(occurred_at - lag(occurred_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM named WHERE profile_id IS NOT NULL AND name IN ('Active on Site', 'Viewed Product', 'Placed Order')
  WINDOW w AS (PARTITION BY profile_id ORDER BY occurred_at, event_id)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY profile_id ORDER BY occurred_at, event_id ROWS UNBOUNDED PRECEDING) AS visit FROM site)
SELECT profile_id, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS events,
  count(*) FILTER (WHERE name = 'Viewed Product') AS product_views, count(*) FILTER (WHERE name = 'Placed Order') AS orders,
  CAST(coalesce(sum({_MONEY}) FILTER (WHERE name = 'Placed Order'), 0) AS DECIMAL(18,2)) AS revenue,
  coalesce(arg_min(attributed_message_id, (occurred_at, event_id)) FILTER (WHERE attributed_message_id <> ''), '') AS message_id
FROM numbered GROUP BY profile_id, visit"""

ERASE_DELETED_PEOPLE_SQL = """SELECT event_id, metric_id, CASE WHEN gone THEN NULL ELSE profile_id END AS profile_id,
  occurred_at, ingested_at, value, message_id, attributed_message_id, attributed_flow_id, flow_id, bounce_type,
  CASE WHEN gone THEN NULL ELSE properties END AS properties
FROM (SELECT *, profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM profiles) AS gone FROM metric_events)"""

SUPPRESSION_LIST_SQL = f"""WITH {_NAMED.strip()},
people AS (
  SELECT profile_id, lower(trim(email, ' ')) AS address, subscriptions.email.marketing.consent AS consent
  FROM profiles QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY updated DESC, page DESC, email DESC) = 1),
hard AS (SELECT DISTINCT profile_id FROM named WHERE name = 'Bounced Email' AND lower(bounce_type) = 'hard'),
spam AS (SELECT DISTINCT profile_id FROM named WHERE name = 'Marked Email as Spam')
SELECT address, count(*) AS profiles,
  coalesce(bool_or(consent IN ('UNSUBSCRIBED', 'SUPPRESSED')), false) AS opted_out,
  bool_or(hard.profile_id IS NOT NULL) AS hard_bounced, bool_or(spam.profile_id IS NOT NULL) AS complained
FROM people LEFT JOIN hard USING (profile_id) LEFT JOIN spam USING (profile_id)
WHERE address <> '' GROUP BY address HAVING opted_out OR hard_bounced OR complained"""

BUYER_COHORT_VALUE_SQL = f"""WITH {_NAMED.strip()},
orders AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', occurred_at)) AS DATE) AS month,
    CAST(date_trunc('month', timezone('UTC', min(occurred_at) OVER (PARTITION BY profile_id))) AS DATE) AS cohort
  FROM named WHERE name = 'Placed Order' AND profile_id IS NOT NULL),
grid AS (
  SELECT c.cohort, c.people, CAST(m.month AS DATE) AS month
  FROM (SELECT cohort, count(DISTINCT profile_id) AS people FROM orders GROUP BY 1) c,
    (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM orders) m
  WHERE m.month >= c.cohort)
SELECT g.cohort, g.month, g.people, count(DISTINCT o.profile_id) AS buyers, count(o.event_id) AS orders,
  CAST(sum(CASE WHEN o.event_id IS NULL THEN 0 ELSE {_MONEY} END) AS DECIMAL(18,2)) AS revenue,
  (SELECT coalesce(sum({_MONEY}), 0)::DOUBLE FROM orders p WHERE p.cohort = g.cohort AND p.month <= g.month) / g.people AS value_per_person
FROM grid g LEFT JOIN orders o ON o.cohort = g.cohort AND o.month = g.month GROUP BY g.cohort, g.month, g.people"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {_NAMED.strip()},
listed AS (
  SELECT profile_id, name, unnest({_ITEMS}) AS product FROM named
  WHERE name IN ('Viewed Product', 'Placed Order') AND occurred_at >= {PERIOD_START} AND occurred_at < {PERIOD_END}),
people AS (
  SELECT product, profile_id, count(*) FILTER (WHERE name = 'Viewed Product') AS views,
    count(*) FILTER (WHERE name = 'Placed Order') AS orders FROM listed GROUP BY ALL)
SELECT product, sum(views)::BIGINT AS views, count(profile_id) FILTER (WHERE views > 0) AS viewers,
  sum(orders)::BIGINT AS orders, count(profile_id) FILTER (WHERE orders > 0) AS buyers,
  count(profile_id) FILTER (WHERE views > 0 AND orders > 0) AS viewers_who_bought,
  coalesce(count(profile_id) FILTER (WHERE views > 0 AND orders > 0)::DOUBLE
    / nullif(count(profile_id) FILTER (WHERE views > 0), 0) * 100, 0.0) AS purchase_rate
FROM people GROUP BY product"""

BOUGHT_TOGETHER_SQL = f"""WITH {_NAMED.strip()},
listed AS (SELECT event_id, unnest({_ITEMS}) AS product FROM named WHERE name = 'Placed Order'),
counts AS (SELECT product, count(*) AS orders FROM listed GROUP BY 1),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS together
  FROM listed a JOIN listed b ON a.event_id = b.event_id AND a.product < b.product GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, together AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
  together * (SELECT count(DISTINCT event_id) FROM listed) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN counts a ON a.product = product_a JOIN counts b ON b.product = product_b"""

EMAIL_FREQUENCY_EFFECT_SQL = f"""WITH {_NAMED.strip()},
sent AS (
  SELECT *, count(*) OVER (PARTITION BY profile_id ORDER BY epoch_us(occurred_at)
    RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW) AS emails_in_week
  FROM named WHERE name = 'Received Email' AND profile_id IS NOT NULL),
reactions AS (
  SELECT profile_id, message_id, max(occurred_at) FILTER (WHERE name = 'Opened Email') AS opened_at,
    max(occurred_at) FILTER (WHERE name = 'Unsubscribed from List') AS out_at
  FROM named WHERE message_id <> '' AND name IN ('Opened Email', 'Unsubscribed from List') GROUP BY ALL)
SELECT emails_in_week, count(*) AS deliveries, count(*) FILTER (WHERE opened_at >= occurred_at) AS opened,
  count(*) FILTER (WHERE out_at >= occurred_at) AS opted_out,
  count(*) FILTER (WHERE opened_at >= occurred_at) / count(*)::DOUBLE * 100 AS open_rate,
  count(*) FILTER (WHERE out_at >= occurred_at) / count(*)::DOUBLE * 100 AS opt_out_rate
FROM sent LEFT JOIN reactions USING (profile_id, message_id) GROUP BY 1"""

CONSENT_HISTORY_SQL = """WITH versions AS (
  SELECT profile_id, updated, subscriptions.email.marketing.consent AS consent FROM profiles
  QUALIFY row_number() OVER (PARTITION BY profile_id, updated
    ORDER BY page DESC, subscriptions.email.marketing.consent DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM versions WINDOW w AS (PARTITION BY profile_id ORDER BY updated)
  QUALIFY row_number() OVER w = 1 OR consent IS DISTINCT FROM lag(consent) OVER w)
SELECT profile_id, consent, updated AS valid_from, lead(updated) OVER (PARTITION BY profile_id ORDER BY updated) AS valid_to
FROM starts"""
