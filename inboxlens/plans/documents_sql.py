"""Reference SQL (DuckDB dialect) for the jobs over stored service replies."""

from __future__ import annotations

# Replies parsed once: the series list, the dates and the requested measurement.
_REPLIES = """replies AS (
  SELECT response_id, metric_id,
    CASE WHEN json_valid(body) THEN body::JSON END AS doc,
    json_extract_string(request, '$.measurements[0]') AS requested
  FROM aggregate_responses),
series AS (
  SELECT r.response_id, r.metric_id, r.requested,
    json_array_length(r.doc, '$.data.attributes.dates') AS expected,
    CAST(idx.rowid AS INTEGER) AS series_index, s.value AS s
  FROM replies r, LATERAL (
    SELECT unnest(range(CAST(json_array_length(r.doc, '$.data.attributes.data') AS BIGINT))) AS rowid) idx,
    LATERAL (SELECT json_extract(r.doc, '$.data.attributes.data[' || idx.rowid || ']') AS value) s
  WHERE json_type(r.doc, '$.data.attributes.data') = 'ARRAY')"""

SCAN_AGGREGATE_SERIES_SQL = f"""WITH {_REPLIES},
measures AS (
  SELECT se.response_id, se.metric_id, se.series_index,
    CAST(json_extract_string(se.s, '$.dimensions') AS VARCHAR[]) AS dimensions,
    k.key AS measurement, json_extract(se.s, '$.measurements."' || k.key || '"') AS vals
  FROM series se, LATERAL (SELECT unnest(json_keys(se.s, '$.measurements')) AS key) k),
months AS (
  SELECT m.*, CAST(i.idx AS INTEGER) AS month_index
  FROM measures m, LATERAL (SELECT unnest(range(CAST(json_array_length(m.vals) AS BIGINT))) AS idx) i)
SELECT mo.response_id, mo.metric_id, mo.series_index, mo.dimensions, mo.measurement, mo.month_index,
  try_cast(left(json_extract_string(r.doc, '$.data.attributes.dates[' || mo.month_index || ']'), 10) AS DATE)
    AS month,
  CAST(json_extract(mo.vals, '$[' || mo.month_index || ']') AS DOUBLE) AS value
FROM months mo JOIN replies r USING (response_id)"""

SERIES_TOTAL_SQL = f"""WITH {_REPLIES},
per_series AS (
  SELECT response_id, (
    SELECT coalesce(sum(coalesce(CAST(v AS DOUBLE), 0)), 0)
    FROM (SELECT unnest(CAST(json_extract(s, '$.measurements."' || requested || '"') AS JSON[])) AS v)) AS t
  FROM series)
SELECT r.response_id, r.metric_id, r.requested AS measurement, coalesce(sum(p.t), 0.0) AS total
FROM replies r LEFT JOIN per_series p USING (response_id)
WHERE json_type(r.doc, '$.data.attributes.data') = 'ARRAY'
GROUP BY r.response_id, r.metric_id, r.requested"""

_TIMELINES = """parsed AS (
  SELECT timeline_id, metric_id, fetched_at,
    CASE WHEN json_valid(body) THEN body::JSON END AS doc
  FROM timelines),
entries AS (
  SELECT p.timeline_id, p.metric_id, CAST(i.idx AS INTEGER) AS entry_index,
    json_extract(p.doc, '$.data[' || i.idx || ']') AS e
  FROM parsed p, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(p.doc, '$.data'), 0) AS BIGINT))) AS idx) i)"""

SCAN_TIMELINE_SQL = f"""WITH {_TIMELINES}
SELECT p.timeline_id, p.metric_id, CAST(json_extract(p.doc, '$.count') AS BIGINT) AS timeline_count,
  e.entry_index, json_extract_string(e.e, '$.statistic_id') AS statistic_id,
  to_timestamp(CAST(json_extract(e.e, '$.timestamp') AS BIGINT)) AS entry_at,
  CAST(json_extract(e.e, '$.conversion_count') AS BIGINT) AS conversion_count
FROM parsed p LEFT JOIN entries e USING (timeline_id)"""

TIMELINE_HEAD_SQL = """SELECT timeline_id, CAST(json_extract(doc, '$.count') AS BIGINT) AS timeline_count,
  to_timestamp(CAST(json_extract(doc, '$.data[0].timestamp') AS BIGINT)) AS first_at,
  coalesce(CAST(json_extract(doc, '$.data[0].conversion_count') AS BIGINT), 0) AS first_conversions
FROM (SELECT timeline_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM timelines)"""

EPOCH_TO_UTC_TEXT_SQL = f"""WITH {_TIMELINES}
SELECT timeline_id, entry_index,
  strftime(to_timestamp(CAST(json_extract(e, '$.timestamp') AS BIGINT)) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
    AS utc_text
FROM entries"""

METRIC_TIMELINES_SQL = f"""WITH {_TIMELINES},
seed AS (
  SELECT timeline_id FROM timelines ORDER BY fetched_at DESC, timeline_id DESC LIMIT 1),
seed_entries AS (
  SELECT entry_index AS seed_position, json_extract_string(e, '$.statistic_id') AS statistic_id
  FROM entries WHERE timeline_id = (SELECT timeline_id FROM seed))
SELECT s.seed_position, s.statistic_id, t.timeline_id, t.fetched_at
FROM seed_entries s JOIN timelines t ON t.metric_id = s.statistic_id"""

VALIDATE_SERIES_SQL = f"""WITH {_REPLIES},
checked AS (
  SELECT response_id, series_index,
    json_extract(s, '$.measurements."' || requested || '"') AS vals, expected
  FROM series),
reasons AS (
  SELECT response_id, series_index,
    CASE
      WHEN vals IS NULL OR json_type(vals) = 'NULL' THEN 'missing_measurement'
      WHEN json_array_length(vals) <> expected THEN 'wrong_length'
      WHEN EXISTS (SELECT 1 FROM unnest(CAST(vals AS JSON[])) AS t(v) WHERE v IS NULL OR json_type(v) = 'NULL')
        THEN 'null_value'
    END AS reason
  FROM checked),
bodies AS (
  SELECT response_id, CAST(NULL AS INTEGER) AS series_index,
    CASE WHEN json_extract(doc, '$.errors') IS NOT NULL THEN 'error_reply' ELSE 'bad_body' END AS reason
  FROM replies WHERE coalesce(json_type(doc, '$.data.attributes.data'), '') <> 'ARRAY')
SELECT response_id, series_index, reason IS NULL AS valid, reason FROM reasons
UNION ALL
SELECT response_id, series_index, FALSE AS valid, reason FROM bodies"""

TIMELINE_CONVERSION_RATE_SQL = f"""WITH heads AS ({TIMELINE_HEAD_SQL}),
rates AS (
  SELECT timeline_id,
    CASE WHEN timeline_count IS NULL THEN NULL
      ELSE coalesce(first_conversions::DOUBLE / nullif(timeline_count, 0) * 100, 0.0) END AS rate
  FROM heads)
SELECT timeline_id, rate, printf('%.2f', rate) || '%' AS rate_text FROM rates"""
