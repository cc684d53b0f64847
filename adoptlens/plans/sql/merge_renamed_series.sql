-- Monthly lines with renamed packages' old and new names summed.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m)
SELECT m.month, COALESCE(r.new_package, m.package) AS key, CAST(SUM(m.downloads) AS BIGINT) AS downloads
FROM m LEFT JOIN package_renames r ON r.old_package = m.package GROUP BY 1, 2
