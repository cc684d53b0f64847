-- First, last and peak month of each cohort package.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2)
SELECT package, MIN(month) AS first_month, MAX(month) AS last_month,
       CAST(COUNT(*) AS BIGINT) AS months_present,
       arg_min(month, (-downloads, month)) AS peak_month, MAX(downloads) AS peak_downloads
FROM m GROUP BY package
