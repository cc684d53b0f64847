-- Monthly distinct stargazers per repository and how many are new to it.
WITH r AS (
  SELECT CAST(date_trunc('month', e.created_at AT TIME ZONE 'UTC') AS DATE) AS month, a.repo, e.actor_id
  FROM repo_events e JOIN aliases a ON e.repo_name = a.alias
  WHERE e.event_type = 'WatchEvent' AND e.created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND e.actor_id IS NOT NULL),
f AS (SELECT repo, actor_id, MIN(month) AS month FROM r GROUP BY 1, 2),
g AS (SELECT month, repo, CAST(COUNT(DISTINCT actor_id) AS BIGINT) AS stargazers FROM r GROUP BY 1, 2),
n AS (SELECT month, repo, CAST(COUNT(*) AS BIGINT) AS new_stargazers FROM f GROUP BY 1, 2)
SELECT g.month, g.repo, g.stargazers, CAST(COALESCE(n.new_stargazers, 0) AS BIGINT) AS new_stargazers
FROM g LEFT JOIN n USING (month, repo)
