-- Month by month, each cohort package's downloads per Python version, mirrors excluded.
WITH c AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, project AS package,
         python, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2, 3)
SELECT month, package, python, downloads,
       downloads / SUM(downloads) OVER (PARTITION BY month, package) AS share
FROM c
