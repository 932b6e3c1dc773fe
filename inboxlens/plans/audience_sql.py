"""Reference SQL (DuckDB dialect) for the audience jobs, with the default parameters."""

from __future__ import annotations

from inboxlens.plans.reporting_sql import CONSENT_AT, PROFILE_STATE_CTE

PROFILE_CONSENT_SQL = f"""WITH {PROFILE_STATE_CTE.strip()}
SELECT profile_id, consent, consent_timestamp, consent_at FROM profile_state WHERE has_marketing"""

LOCALIZE_CONSENT_TIME_SQL = f"""SELECT profile_id, updated, consent_at,
  CAST(timezone('Asia/Bangkok', consent_at) AS TIMESTAMP) AS consent_local
FROM (SELECT profile_id, updated,
  {CONSENT_AT.replace('ts', 'subscriptions.email.marketing.consent_timestamp')} AS consent_at FROM profiles)"""

SEGMENT_PROFILES_SQL = f"""WITH {PROFILE_STATE_CTE.strip()}
SELECT DISTINCT m.segment_id, m.profile_id, p.consent, p.consent_timestamp
FROM segment_members m
JOIN segments s ON s.segment_id = m.segment_id AND s.name = 'All Subscribers Segment'
JOIN profile_state p ON p.profile_id = m.profile_id"""

SEGMENT_SIZES_SQL = """SELECT s.segment_id, s.name, s.profile_count,
  CAST((SELECT count(DISTINCT m.profile_id) FROM segment_members m WHERE m.segment_id = s.segment_id) AS BIGINT)
    AS member_count
FROM segments s"""

CONSENT_SUMMARY_SQL = f"""WITH {PROFILE_STATE_CTE.strip()}
SELECT consent, count(*) AS people, count(consent_at) AS with_time FROM profile_state GROUP BY consent"""

SUBSCRIBER_GROWTH_DAILY_SQL = f"""WITH {PROFILE_STATE_CTE.strip()},
daily AS (
  SELECT CAST(timezone('Asia/Bangkok', consent_at) AS DATE) AS local_day, count(*) AS new_subscribed
  FROM profile_state WHERE has_marketing AND consent = 'SUBSCRIBED' AND consent_at IS NOT NULL GROUP BY 1)
SELECT local_day, new_subscribed,
  CAST(sum(new_subscribed) OVER (ORDER BY local_day) AS BIGINT) AS cumulative
FROM daily"""

SEGMENT_OVERLAP_SQL = """WITH m AS (SELECT DISTINCT segment_id, profile_id FROM segment_members)
SELECT a.segment_id AS segment_a, b.segment_id AS segment_b, count(*) AS shared
FROM m a JOIN m b ON a.profile_id = b.profile_id AND a.segment_id < b.segment_id
GROUP BY 1, 2"""
