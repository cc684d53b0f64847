-- Projects outside the cohort whose share of downloads moves with that of a cohort category.
WITH monthly AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, project, COUNT(*) AS d FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi')) GROUP BY ALL),
totals AS (SELECT month, SUM(d) AS total FROM monthly GROUP BY month),
groups AS (
  SELECT category, month, SUM(d) / ANY_VALUE(total) AS y FROM monthly JOIN totals USING (month) JOIN cohort ON package = project
  WHERE category <> 'baseline' GROUP BY ALL),
both_sides AS (
  SELECT project, category, d / total AS x, y, CASE WHEN month = (SELECT MAX(month) FROM monthly) THEN d END AS latest
  FROM monthly JOIN totals USING (month) JOIN groups USING (month) WHERE project NOT IN (SELECT package FROM cohort))
SELECT b.project, category, COUNT(*) AS months, CASE WHEN MIN(x) < MAX(x) AND MIN(y) < MAX(y) THEN corr(ln(x), ln(y)) END AS correlation,
       COALESCE(ANY_VALUE(m.d), 0) AS latest_downloads
FROM both_sides b LEFT JOIN monthly m ON m.project = b.project AND m.month = (SELECT MAX(month) FROM monthly)
GROUP BY b.project, category HAVING COUNT(*) >= 12
