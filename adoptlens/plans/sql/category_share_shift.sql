-- Monthly share of each non-baseline category and its change.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), b AS (
  SELECT m.month, c.category, CAST(SUM(m.downloads) AS BIGINT) AS downloads
  FROM m JOIN cohort c USING (package) WHERE c.category IS NOT NULL AND c.category <> 'baseline' GROUP BY 1, 2),
sh AS (SELECT *, downloads / SUM(downloads) OVER (PARTITION BY month) AS share, year(month) * 12 + month(month) AS t FROM b)
SELECT a.month, a.category, a.downloads, a.share, a.share - p.share AS share_change
FROM sh a LEFT JOIN sh p ON p.category = a.category AND p.t = a.t - 1
