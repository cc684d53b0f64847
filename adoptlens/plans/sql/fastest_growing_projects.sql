-- Busy projects ranked by growth over the last twelve months.
WITH c AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, project,
         CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log WHERE installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi')
  GROUP BY 1, 2),
e AS (SELECT MAX(month) AS end_month FROM c),
j AS (
  SELECT a.project, a.downloads AS end_downloads, CAST(COALESCE(b.downloads, 0) AS BIGINT) AS base_downloads
  FROM c a CROSS JOIN e
  LEFT JOIN c b ON b.project = a.project AND b.month = CAST(e.end_month - INTERVAL 12 MONTH AS DATE)
  WHERE a.month = e.end_month AND a.downloads >= 1000),
k AS (SELECT *, CASE WHEN base_downloads = 0 THEN NULL ELSE end_downloads / base_downloads END AS multiple FROM j)
SELECT project, end_downloads, base_downloads, multiple,
       CAST(CASE WHEN multiple IS NULL THEN (SELECT COUNT(multiple) FROM k) + 1
            ELSE (SELECT COUNT(*) FROM k k2 WHERE k2.multiple > k.multiple) + 1 END AS INTEGER) AS growth_rank
FROM k
