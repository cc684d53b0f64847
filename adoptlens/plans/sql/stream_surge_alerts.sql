-- Days with over three times the mean downloads of the 28 days before.
WITH days AS (
  SELECT project, CAST(ts AS DATE) AS day, COUNT(*) AS downloads FROM download_log WHERE (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi')) GROUP BY ALL),
levels AS (
  SELECT *, COALESCE(SUM(downloads) OVER (PARTITION BY project ORDER BY day
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS month_before FROM days)
SELECT project, day, downloads, month_before / 28 AS level FROM levels WHERE downloads >= 10 AND 28 * downloads > 3 * month_before
