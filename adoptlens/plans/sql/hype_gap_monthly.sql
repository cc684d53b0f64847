-- Installs per star of each bridged repository in every month with both figures.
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
s AS (SELECT repo, month, CAST(SUM(new_stars) OVER (PARTITION BY repo ORDER BY month) AS BIGINT) AS cum FROM s0)
SELECT s.month, s.repo, b.package, s.cum AS stars, m.downloads AS installs,
       CASE WHEN s.cum = 0 THEN NULL ELSE m.downloads / s.cum END AS installs_per_star
FROM s JOIN bridge b ON b.repo = s.repo JOIN m ON m.package = b.package AND m.month = s.month
