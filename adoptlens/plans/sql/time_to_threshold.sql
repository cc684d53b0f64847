-- Months from each repository's first star month until it reaches 50,000 stars.
WITH s0 AS (
  SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
         repo_name AS repo, CAST(COUNT(*) AS BIGINT) AS new_stars
  FROM repo_events
  WHERE event_type = 'WatchEvent' AND created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND repo_name IN (SELECT repo FROM aliases)
  GROUP BY 1, 2),
s AS (SELECT month, repo, SUM(new_stars) OVER (PARTITION BY repo ORDER BY month) AS cumulative_stars FROM s0)
SELECT repo, MIN(month) AS first_month, MIN(CASE WHEN cumulative_stars >= 50000 THEN month END) AS reached_month,
       CAST((year(MIN(CASE WHEN cumulative_stars >= 50000 THEN month END)) * 12 + month(MIN(CASE WHEN cumulative_stars >= 50000 THEN month END)))
            - (year(MIN(month)) * 12 + month(MIN(month))) AS INTEGER) AS months
FROM s GROUP BY repo
