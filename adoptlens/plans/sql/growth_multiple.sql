-- Latest month over the 2022-10 month, per package.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m)
SELECT key, MAX(CASE WHEN month = DATE '2022-10-01' THEN value END) AS base_value,
       MAX(CASE WHEN month = (SELECT MAX(month) FROM s) THEN value END) AS end_value,
       MAX(CASE WHEN month = (SELECT MAX(month) FROM s) THEN value END)
         / NULLIF(MAX(CASE WHEN month = DATE '2022-10-01' THEN value END), 0) AS multiple
FROM s GROUP BY key
