-- Monthly stars, pushes, forks and all events per tracked repository, each event id once.
WITH e AS (
  SELECT DISTINCT CAST(date_trunc('month', e.created_at AT TIME ZONE 'UTC') AS DATE) AS month,
         a.repo, e.event_id, e.event_type
  FROM repo_events e JOIN aliases a ON e.repo_name = a.alias
  WHERE e.created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND e.event_id IS NOT NULL)
SELECT month, repo,
       CAST(COUNT(*) FILTER (WHERE event_type = 'WatchEvent') AS BIGINT) AS stars,
       CAST(COUNT(*) FILTER (WHERE event_type = 'PushEvent') AS BIGINT) AS pushes,
       CAST(COUNT(*) FILTER (WHERE event_type = 'ForkEvent') AS BIGINT) AS forks,
       CAST(COUNT(*) AS BIGINT) AS events
FROM e GROUP BY 1, 2
