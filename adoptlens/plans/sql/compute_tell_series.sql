-- Monthly lines of five infrastructure packages, under their labels.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2)
SELECT month, c.label AS package, downloads
FROM m JOIN cohort c USING (package)
WHERE m.package IN ('tensorkit', 'transformo', 'servellm', 'speedup', 'adaptr')
ORDER BY month, c.label
