-- Monthly stars with old repository names folded into the current name.
WITH s0 AS (
  SELECT CAST(date_trunc('month', e.created_at AT TIME ZONE 'UTC') AS DATE) AS month, a.repo,
         CAST(COUNT(*) AS BIGINT) AS new_stars
  FROM repo_events e JOIN aliases a ON e.repo_name = a.alias
  WHERE e.event_type = 'WatchEvent' AND e.created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT month, repo, new_stars,
       CAST(SUM(new_stars) OVER (PARTITION BY repo ORDER BY month) AS BIGINT) AS cumulative_stars
FROM s0
