-- New stargazers per month, and how many of them take part within 90 days.
WITH counted AS (
  SELECT repo, actor_id, event_type, created_at FROM repo_events JOIN (SELECT alias, repo FROM aliases) ON alias = repo_name
  WHERE created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND actor_id IS NOT NULL),
joined AS (SELECT repo, actor_id, MIN(created_at) AS since FROM counted WHERE event_type = 'WatchEvent' GROUP BY ALL),
users AS (
  SELECT *, EXISTS (SELECT 1 FROM counted c WHERE c.repo = j.repo AND c.actor_id = j.actor_id AND event_type <> 'WatchEvent'
                    AND created_at >= since AND created_at <= since + INTERVAL 2160 HOUR) AS involved FROM joined j)
SELECT CAST(date_trunc('month', since) AS DATE) AS month, repo, COUNT(*) AS stargazers,
       COUNT(*) FILTER (WHERE involved) AS involved, COUNT(*) FILTER (WHERE involved) / COUNT(*) AS involved_share
FROM users GROUP BY ALL
