-- Monthly share of cohort downloads made by mirroring clients.
SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, project AS package,
       CAST(COUNT(*) AS BIGINT) AS all_downloads,
       CAST(COUNT(*) FILTER (WHERE installer IN ('bandersnatch', 'devpi')) AS BIGINT) AS mirror_downloads,
       COUNT(*) FILTER (WHERE installer IN ('bandersnatch', 'devpi')) / COUNT(*) AS mirror_share
FROM download_log
WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND project IN (SELECT package FROM cohort)
GROUP BY 1, 2
