-- Month by month, each cohort package's downloads, wheel downloads and wheel share.
SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, project AS package,
       CAST(COUNT(*) AS BIGINT) AS downloads,
       CAST(COUNT(*) FILTER (WHERE file_type = 'bdist_wheel') AS BIGINT) AS wheel_downloads,
       COUNT(*) FILTER (WHERE file_type = 'bdist_wheel') / COUNT(*) AS wheel_share
FROM download_log
WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
  AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
  AND project IN (SELECT package FROM cohort)
GROUP BY 1, 2
