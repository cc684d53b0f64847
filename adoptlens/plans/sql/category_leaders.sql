-- The leading package of each category in each month.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2)
SELECT month, c.category, arg_min(package, (-downloads, package)) AS leader,
       MAX(downloads) AS downloads, MAX(downloads) / SUM(downloads) AS share
FROM m JOIN cohort c USING (package)
WHERE c.category IS NOT NULL
GROUP BY 1, 2
