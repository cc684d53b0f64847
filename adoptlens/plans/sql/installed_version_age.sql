-- Age of the versions that clients install, per month and project.
WITH firsts AS (SELECT project, version, MIN(CAST(ts AS DATE)) AS first_day FROM download_log GROUP BY ALL),
ages AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, project, date_diff('day', first_day, CAST(ts AS DATE)) AS age
  FROM download_log JOIN firsts USING (project, version)
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi')))
SELECT month, project, COUNT(*) AS downloads, AVG(age) AS mean_age, CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_age,
       COUNT(*) FILTER (WHERE age > 365) / COUNT(*) AS old_share
FROM ages GROUP BY ALL
