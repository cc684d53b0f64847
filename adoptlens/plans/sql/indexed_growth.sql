-- Each package indexed to 100 at its first month on or after 2022-10.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), a AS (SELECT key, MIN(month) AS anchor_month, arg_min(value, month) AS av FROM s WHERE month >= DATE '2022-10-01' GROUP BY key)
SELECT s.key, s.month, a.anchor_month, 100.0 * s.value / NULLIF(a.av, 0) AS index_value
FROM s JOIN a ON s.key = a.key WHERE s.month >= a.anchor_month
