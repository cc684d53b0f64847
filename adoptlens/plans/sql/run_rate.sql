-- Non-baseline share and months to add 1e10 downloads at the latest rate.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2), j AS (SELECT m.*, c.category FROM m JOIN cohort c USING (package)),
t AS (SELECT SUM(downloads) AS total, SUM(CASE WHEN category IS NOT NULL AND category <> 'baseline' THEN downloads END) AS ai,
             SUM(CASE WHEN category IS NOT NULL AND category <> 'baseline' AND month = (SELECT MAX(month) FROM m) THEN downloads END) AS ai_monthly
      FROM j)
SELECT CASE WHEN total = 0 THEN NULL ELSE ai / total END AS ai_share, CAST(ai_monthly AS BIGINT) AS ai_monthly,
       CASE WHEN ai_monthly = 0 THEN NULL ELSE 1e10 / ai_monthly END AS months_to_target
FROM t
