-- Monthly API-client downloads per serving-infrastructure download.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m)
SELECT month,
       CAST(SUM(CASE WHEN key IN ('promptly', 'tokenwire', 'routerly', 'chainweave') THEN value END) AS BIGINT) AS numerator,
       CAST(SUM(CASE WHEN key IN ('tensorkit', 'transformo', 'servellm', 'speedup', 'adaptr') THEN value END) AS BIGINT) AS denominator,
       SUM(CASE WHEN key IN ('promptly', 'tokenwire', 'routerly', 'chainweave') THEN value END)
         / NULLIF(SUM(CASE WHEN key IN ('tensorkit', 'transformo', 'servellm', 'speedup', 'adaptr') THEN value END), 0) AS ratio
FROM s
WHERE key IN ('promptly', 'tokenwire', 'routerly', 'chainweave', 'tensorkit', 'transformo', 'servellm', 'speedup', 'adaptr')
GROUP BY month
