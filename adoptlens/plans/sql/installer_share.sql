-- Each installer's share of a cohort package's all-time downloads.
WITH c AS (
  SELECT project AS package, installer, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log WHERE project IN (SELECT package FROM cohort) GROUP BY 1, 2)
SELECT package, installer, downloads, downloads / SUM(downloads) OVER (PARTITION BY package) AS share
FROM c
