"""Reference SQL (DuckDB dialect) for the report-history jobs, with the default parameters."""

from __future__ import annotations

from inboxlens.plans.reporting_sql import REPORT_COLUMNS, counters_cte, report_rows_cte

# The stored history with its columns matched by name and cast to the declared types.
STORED = """stored AS (
  SELECT CAST(date AS VARCHAR) AS date, CAST(title AS VARCHAR) AS title,
    CAST(open_rate AS DOUBLE) AS open_rate, CAST(click_rate AS DOUBLE) AS click_rate,
    CAST(unsubscribed_rate AS DOUBLE) AS unsubscribed_rate, CAST(bounce_rate AS DOUBLE) AS bounce_rate,
    CAST(delivery_rate AS DOUBLE) AS delivery_rate, CAST(conversion_rate AS DOUBLE) AS conversion_rate,
    CAST(revenue_per_email AS DOUBLE) AS revenue_per_email,
    CAST(product_purchase_rate AS DOUBLE) AS product_purchase_rate,
    CAST(average_order_value AS DOUBLE) AS average_order_value,
    CAST(new_subscribers AS BIGINT) AS new_subscribers, CAST(subscriber_counts AS BIGINT) AS subscriber_counts
  FROM report_history)"""

# Distinct rows with a real MM-dd-yyyy date and the parsed day.
DATED = f"""{STORED},
dated AS (
  SELECT DISTINCT *, CAST(try_strptime(date, '%m-%d-%Y') AS DATE) AS day FROM stored
  WHERE regexp_full_match(date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}'))"""

CONFORM_TABLE_SCHEMA_SQL = f"WITH {STORED}\nSELECT {REPORT_COLUMNS} FROM stored"

DEDUPLICATE_HISTORY_SQL = f"WITH {STORED}\nSELECT DISTINCT {REPORT_COLUMNS} FROM stored"

HISTORY_CONFLICTS_SQL = f"""WITH {STORED},
variants AS (
  SELECT {REPORT_COLUMNS}, count(*) AS n FROM stored
  WHERE date IS NOT NULL AND title IS NOT NULL GROUP BY ALL)
SELECT date, title, CAST(sum(n) AS BIGINT) AS stored_rows, count(*) AS variants
FROM variants GROUP BY date, title HAVING count(*) > 1"""

HISTORY_MONTHLY_TREND_SQL = f"""WITH {DATED}
SELECT CAST(date_trunc('month', day) AS DATE) AS month, title, count(DISTINCT day) AS days,
  avg(open_rate) AS avg_open_rate, avg(click_rate) AS avg_click_rate, avg(conversion_rate) AS avg_conversion_rate
FROM dated WHERE day IS NOT NULL GROUP BY 1, 2"""

HISTORY_LATEST_SQL = f"""WITH {DATED}
SELECT {REPORT_COLUMNS} FROM dated WHERE day = (SELECT max(day) FROM dated WHERE day IS NOT NULL)"""

_VALUES = [
    "open_rate",
    "click_rate",
    "unsubscribed_rate",
    "bounce_rate",
    "delivery_rate",
    "conversion_rate",
    "revenue_per_email",
    "product_purchase_rate",
    "average_order_value",
    "new_subscribers",
    "subscriber_counts",
]


def _merged(batch: str) -> str:
    """Target rows updated from ``batch`` on (date, title), plus unmatched batch rows."""
    updated = ", ".join(f"CASE WHEN b.title IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}" for c in _VALUES)
    return f"""merged AS (
  SELECT t.date, t.title, {updated}
  FROM stored t LEFT JOIN (SELECT DISTINCT * FROM {batch}) b ON t.date = b.date AND t.title = b.title
  UNION ALL
  SELECT DISTINCT b.* FROM {batch} b
  WHERE NOT EXISTS (SELECT 1 FROM stored t WHERE t.date = b.date AND t.title = b.title))"""


STAGE_BATCH_SQL = f"""WITH {counters_cte().strip()},
{report_rows_cte()}
SELECT DISTINCT {REPORT_COLUMNS} FROM report_rows"""

UPSERT_REPORT_SQL = f"""WITH {counters_cte("TIMESTAMPTZ '2024-04-14 17:00:00+00'").strip()},
{report_rows_cte("04-15-2024")},
{STORED},
{_merged("report_rows")}
SELECT {REPORT_COLUMNS} FROM merged"""

DAILY_KPI_REFRESH_SQL = f"""WITH {counters_cte().strip()},
{report_rows_cte()},
{STORED},
{_merged("report_rows")}
SELECT DISTINCT {REPORT_COLUMNS} FROM merged"""

# Every local day of April 2024 as of 23:57 Bangkok time: only the cutoff and the label change.
REPORT_BACKFILL_SQL = f"""WITH {counters_cte().strip()},
days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-04-01', DATE '2024-04-30', INTERVAL 1 DAY) AS g(d)),
per_day AS (
  SELECT d.day, (
    SELECT count(*) FROM named_members nm JOIN profile_state p USING (profile_id)
    WHERE p.consent = 'SUBSCRIBED' AND p.consent_at < timezone('Asia/Bangkok', CAST(d.day AS TIMESTAMP))) AS before
  FROM days d),
day_rows AS (
  SELECT strftime(pd.day, '%m-%d-%Y') AS date, t.title, k.open_rate, k.click_rate, k.unsubscribed_rate,
    k.bounce_rate, k.delivery_rate,
    CASE WHEN t.title = 'Active on Site' THEN k.active_on_site_rate ELSE k.viewed_product_rate END
      AS conversion_rate,
    k.revenue_per_email, k.product_purchase_rate, k.average_order_value,
    CAST(k.subscribers - CASE WHEN g.has_sub THEN pd.before ELSE 0 END AS BIGINT) AS new_subscribers,
    k.subscribers AS subscriber_counts
  FROM kpis k, gates g, per_day pd, (VALUES ('Active on Site'), ('Viewed Product')) AS t(title)),
{STORED},
{_merged("day_rows")}
SELECT DISTINCT {REPORT_COLUMNS} FROM merged"""

HISTORY_GAPS_SQL = f"""WITH {DATED},
span AS (SELECT title, min(day) AS first_day, max(day) AS last_day FROM dated WHERE day IS NOT NULL GROUP BY title),
days AS (
  SELECT title, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT strftime(d.day, '%m-%d-%Y') AS date, d.title, d.day
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM dated x WHERE x.title = d.title AND x.day = d.day)"""
