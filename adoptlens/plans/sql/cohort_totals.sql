-- Total downloads, non-baseline downloads and the latest month.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2)
SELECT CAST(SUM(downloads) AS BIGINT) AS total_downloads,
       CAST(SUM(CASE WHEN c.category IS NOT NULL AND c.category <> 'baseline' THEN downloads END) AS BIGINT) AS ai_downloads,
       MAX(month) AS latest_month
FROM m JOIN cohort c USING (package)
