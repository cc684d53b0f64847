-- Monthly downloads of every project, mirrors excluded.
SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, project,
       CAST(COUNT(*) AS BIGINT) AS downloads
FROM download_log
WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
  AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
GROUP BY 1, 2
