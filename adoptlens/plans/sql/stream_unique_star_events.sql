-- Monthly stars of tracked repositories, each event id counted once, with running totals.
WITH e AS (
  SELECT CAST(date_trunc('month', e.created_at AT TIME ZONE 'UTC') AS DATE) AS month, a.repo, e.event_id
  FROM repo_events e JOIN aliases a ON e.repo_name = a.alias
  WHERE e.event_type = 'WatchEvent' AND e.created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'),
m AS (SELECT month, repo, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS new_stars FROM e GROUP BY 1, 2)
SELECT month, repo, new_stars,
       CAST(SUM(new_stars) OVER (PARTITION BY repo ORDER BY month) AS BIGINT) AS cumulative_stars
FROM m
