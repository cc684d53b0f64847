-- Log-linear trend of the last 12 months and three forecast months per package.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), e AS (SELECT MAX(t) AS et FROM s),
f AS (SELECT key, regr_slope(ln(value), t) AS b, regr_intercept(ln(value), t) AS a
      FROM s, e WHERE value > 0 AND t BETWEEN e.et - 11 AND e.et GROUP BY key HAVING COUNT(*) >= 6),
h AS (SELECT unnest([1, 2, 3]) AS h)
SELECT f.key AS package, CAST(make_date(CAST((e.et + h.h - 1) // 12 AS INTEGER), CAST((e.et + h.h - 1) % 12 + 1 AS INTEGER), 1) AS DATE) AS month,
       exp(f.a + f.b * (e.et + h.h)) AS forecast, exp(f.b) - 1 AS monthly_growth
FROM f, e, h
