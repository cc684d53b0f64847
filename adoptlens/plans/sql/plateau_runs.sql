-- Runs of at least three months within 5% of the value three months earlier.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), q AS (
  SELECT a.key, a.month, a.t FROM s a JOIN s b ON a.key = b.key AND b.t = a.t - 3
  WHERE b.value <> 0 AND abs(a.value / b.value - 1) <= 0.05),
g AS (SELECT key, month, t - ROW_NUMBER() OVER (PARTITION BY key ORDER BY t) AS grp FROM q)
SELECT key, MIN(month) AS first_month, MAX(month) AS last_month, CAST(COUNT(*) AS INTEGER) AS months
FROM g GROUP BY key, grp HAVING COUNT(*) >= 3
