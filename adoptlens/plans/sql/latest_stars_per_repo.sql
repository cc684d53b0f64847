-- Each repository's star total at its own latest month.
WITH s0 AS (
  SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
         repo_name AS repo, CAST(COUNT(*) AS BIGINT) AS new_stars
  FROM repo_events
  WHERE event_type = 'WatchEvent' AND created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND repo_name IN (SELECT repo FROM aliases)
  GROUP BY 1, 2),
s AS (
  SELECT month, repo, new_stars,
         CAST(SUM(new_stars) OVER (PARTITION BY repo ORDER BY month) AS BIGINT) AS cumulative_stars
  FROM s0)
SELECT repo, arg_max(cumulative_stars, month) AS cumulative_stars FROM s GROUP BY repo
