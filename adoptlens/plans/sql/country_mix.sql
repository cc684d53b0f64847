-- Month by month, how cohort downloads split across countries, mirrors excluded.
WITH c AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, country_code,
         CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2)
SELECT month, country_code, downloads,
       downloads / SUM(downloads) OVER (PARTITION BY month) AS share
FROM c
