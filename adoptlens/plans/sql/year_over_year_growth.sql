-- Each package's downloads against the same month one year earlier.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m)
SELECT a.key, a.month, a.value, b.value AS prior_value,
       CASE WHEN b.value IS NULL OR b.value = 0 THEN NULL ELSE a.value / b.value - 1 END AS yoy
FROM s a LEFT JOIN s b ON a.key = b.key AND b.t = a.t - 12
