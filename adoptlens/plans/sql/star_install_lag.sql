-- Correlation of star growth with the install growth of some months later.
WITH star_months AS (
  SELECT a.repo, CAST(date_trunc('month', e.created_at) AS DATE) AS month, COUNT(*) AS n
  FROM repo_events e JOIN aliases a ON e.repo_name = a.alias
  WHERE e.event_type = 'WatchEvent' AND e.created_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00' GROUP BY ALL),
install_months AS (
  SELECT project AS package, CAST(date_trunc('month', ts) AS DATE) AS month, COUNT(*) AS n
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND project IN (SELECT package FROM cohort)
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi')) GROUP BY ALL),
star_growth AS (
  SELECT b.repo, b.month, ln(b.n / a.n) AS g FROM star_months a JOIN star_months b
  ON a.repo = b.repo AND b.month = a.month + INTERVAL 1 MONTH),
install_growth AS (
  SELECT b.package, b.month, ln(b.n / a.n) AS g FROM install_months a JOIN install_months b
  ON a.package = b.package AND b.month = a.month + INTERVAL 1 MONTH),
lags AS (SELECT repo, package, CAST(lag AS INTEGER) AS lag FROM bridge, range(0, 13) r(lag)),
pairs AS (
  SELECT l.repo, l.package, l.lag, s.g AS x, i.g AS y
  FROM lags l JOIN star_growth s ON s.repo = l.repo
  JOIN install_growth i ON i.package = l.package AND i.month = s.month + to_months(l.lag))
SELECT l.repo, l.package, l.lag, COUNT(x) AS months,
       CASE WHEN COUNT(x) >= 3 AND MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN corr(x, y) END AS correlation
FROM lags l LEFT JOIN pairs p USING (repo, package, lag) GROUP BY l.repo, l.package, l.lag
