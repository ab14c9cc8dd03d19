"""Reference SQL (DuckDB dialect) for the daily-series payload jobs.

A payload's status is stated with DuckDB's JSON functions: validity, the
top-level keys, and a scan of every day and field of the series.
"""

TRIAGE_SQL = r"""
WITH j AS (
  SELECT fetch_id, symbol, requested_at, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN json_keys(payload) END AS ks
  FROM daily_payloads),
s AS (
  SELECT *, CASE WHEN list_contains(ks, 'Time Series (Daily)')
                 THEN json_extract(payload, '$."Time Series (Daily)"') END AS series
  FROM j),
days AS (
  SELECT s.fetch_id, d.key AS day, d.value AS fields
  FROM s, json_each(s.series) AS d
  WHERE s.series IS NOT NULL AND json_type(s.series) = 'OBJECT'),
bad_days AS (
  SELECT DISTINCT fetch_id FROM days
  WHERE NOT regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     OR try_strptime(day, '%Y-%m-%d') IS NULL
     OR json_type(fields) <> 'OBJECT'
  UNION
  SELECT DISTINCT days.fetch_id FROM days, json_each(days.fields) AS f
  WHERE json_type(days.fields) = 'OBJECT'
    AND (f.value IS NULL OR json_type(f.value) NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         OR NOT regexp_full_match(json_extract_string(f.value, '$'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
SELECT s.fetch_id, s.symbol, s.requested_at,
  CASE WHEN ks IS NULL THEN 'invalid_json'
       WHEN len(ks) = 0 THEN 'empty'
       WHEN list_contains(ks, 'Error Message') THEN 'error_message'
       WHEN NOT list_contains(ks, 'Time Series (Daily)') THEN 'missing_series'
       WHEN json_type(series) <> 'OBJECT' OR s.fetch_id IN (SELECT fetch_id FROM bad_days)
         THEN 'bad_value'
       ELSE 'ok' END AS status,
  series
FROM s
"""

PAYLOAD_TRIAGE_SQL = f"SELECT fetch_id, symbol, status FROM ({TRIAGE_SQL})"

INGEST_DAILY_PAYLOADS_SQL = f"""
WITH t AS ({TRIAGE_SQL}),
d AS (
  SELECT t.fetch_id, t.symbol, e.key AS day, e.value AS f
  FROM t, json_each(t.series) AS e WHERE t.status = 'ok')
SELECT fetch_id, symbol, CAST(day AS DATE) AS date,
  TRY_CAST(json_extract_string(f, '$."1. open"') AS DECIMAL(18,6)) AS open,
  TRY_CAST(json_extract_string(f, '$."2. high"') AS DECIMAL(18,6)) AS high,
  TRY_CAST(json_extract_string(f, '$."3. low"') AS DECIMAL(18,6)) AS low,
  TRY_CAST(json_extract_string(f, '$."4. close"') AS DECIMAL(18,6)) AS close,
  TRY_CAST(json_extract_string(f, '$."5. adjusted close"') AS DECIMAL(18,6)) AS adjusted_close,
  TRY_CAST(TRY_CAST(json_extract_string(f, '$."6. volume"') AS DECIMAL(38,6)) AS BIGINT) AS volume,
  TRY_CAST(json_extract_string(f, '$."7. dividend amount"') AS DECIMAL(18,6)) AS dividend,
  TRY_CAST(json_extract_string(f, '$."8. split coefficient"') AS DECIMAL(18,6)) AS split_coefficient
FROM d
"""

ADJUST_PRICES_SQL = f"""
WITH b AS ({INGEST_DAILY_PAYLOADS_SQL}),
f AS (SELECT *, CASE WHEN close <> 0
                     THEN CAST(adjusted_close AS DOUBLE) / CAST(close AS DOUBLE) END AS factor FROM b)
SELECT fetch_id, symbol, date, CAST(open AS DOUBLE) * factor AS open,
  CAST(high AS DOUBLE) * factor AS high, CAST(low AS DOUBLE) * factor AS low,
  CAST(close AS DOUBLE) * factor AS close, volume
FROM f
"""

CORPORATE_ACTIONS_SQL = f"""
SELECT symbol, date, dividend, split_coefficient, count(*) AS fetches
FROM ({INGEST_DAILY_PAYLOADS_SQL})
WHERE coalesce(dividend > 0, false) OR coalesce(split_coefficient <> 1, false)
GROUP BY symbol, date, dividend, split_coefficient
"""

MISSING_EXTRACTS_SQL = f"""
WITH t AS ({TRIAGE_SQL}),
u AS (
  SELECT *, status = 'ok' AND json_type(series) = 'OBJECT'
            AND len(json_keys(series)) > 0 AS usable FROM t)
SELECT symbol, count(*) AS attempts, max(requested_at) AS last_requested_at,
  arg_max(status, (requested_at, fetch_id)) AS last_status
FROM u GROUP BY symbol HAVING NOT bool_or(coalesce(usable, false))
"""

PAYLOAD_REJECTS_SQL = f"""
SELECT fetch_id, symbol, status AS reason FROM ({TRIAGE_SQL}) WHERE status <> 'ok'
"""
