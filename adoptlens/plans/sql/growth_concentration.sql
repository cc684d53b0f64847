-- Share of each package's gain since first sighting made in the final three months.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), e AS (SELECT MAX(month) AS end_month FROM s),
g AS (SELECT key, arg_min(value, month) AS first_value,
             MAX(CASE WHEN month = e.end_month THEN value END) AS end_value,
             MAX(CASE WHEN month = CAST(e.end_month - INTERVAL 3 MONTH AS DATE) THEN value END) AS back
      FROM s, e GROUP BY key)
SELECT key, end_value - back AS recent_gain, end_value - first_value AS total_gain,
       (end_value - back) / NULLIF(end_value - first_value, 0) AS recent_share
FROM g
