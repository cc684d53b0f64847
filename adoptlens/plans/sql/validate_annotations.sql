-- Proposed marks whose point exists and whose claimed value is within 1%.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m)
SELECT k.key, k.month, k.value, k.note FROM marks k
WHERE EXISTS (SELECT 1 FROM m WHERE m.package = k.key AND m.month = k.month
              AND (k.value IS NULL OR abs(k.value - m.downloads) <= 0.01 * m.downloads))
