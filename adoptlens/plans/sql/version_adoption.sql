-- Monthly downloads per package and major version, with the share of the package's month.
SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, project AS package,
       TRY_CAST(regexp_extract(version, '^[0-9]+') AS BIGINT) AS major,
       CAST(COUNT(*) AS BIGINT) AS downloads,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY date_trunc('month', ts AT TIME ZONE 'UTC'), project) AS share
FROM download_log
WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
  AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
GROUP BY date_trunc('month', ts AT TIME ZONE 'UTC'), project, 3
