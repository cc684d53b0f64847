-- Latest-month downloads of each non-baseline package over each baseline package's.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2), l AS (SELECT m.*, c.category FROM m JOIN cohort c USING (package) WHERE month = (SELECT MAX(month) FROM m))
SELECT a.package, b.package AS baseline,
       CASE WHEN b.downloads = 0 THEN NULL ELSE a.downloads / b.downloads END AS ratio
FROM l a JOIN l b ON a.month = b.month
WHERE a.category IS NOT NULL AND a.category <> 'baseline' AND b.category = 'baseline'
