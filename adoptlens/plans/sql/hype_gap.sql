-- Installs per star of each bridged repository.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2), s0 AS (
  SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
         repo_name AS repo, CAST(COUNT(*) AS BIGINT) AS new_stars
  FROM repo_events
  WHERE event_type = 'WatchEvent' AND created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND repo_name IN (SELECT repo FROM aliases)
  GROUP BY 1, 2),
s AS (SELECT repo, SUM(new_stars) OVER (PARTITION BY repo ORDER BY month) AS cum, month FROM s0),
l AS (SELECT repo, CAST(arg_max(cum, month) AS BIGINT) AS stars FROM s GROUP BY repo)
SELECT l.repo, l.stars, m.downloads AS monthly_installs,
       CASE WHEN l.stars = 0 THEN NULL ELSE ROUND(m.downloads / l.stars) END AS installs_per_star
FROM l JOIN bridge b ON b.repo = l.repo
JOIN m ON m.package = b.package AND m.month = (SELECT MAX(month) FROM m)
ORDER BY installs_per_star DESC NULLS LAST
