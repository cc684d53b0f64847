-- One- to three-month-ahead forecasts from every origin month against the actual values.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), f AS (
  SELECT o.key, o.month AS origin, o.t AS ot, regr_slope(ln(x.value), x.t) AS b, regr_intercept(ln(x.value), x.t) AS a
  FROM s o JOIN s x ON x.key = o.key AND x.t BETWEEN o.t - 11 AND o.t AND x.value > 0
  GROUP BY 1, 2, 3 HAVING COUNT(*) >= 6),
h AS (SELECT unnest([1, 2, 3]) AS h)
SELECT f.key AS package, f.origin, CAST(h.h AS INTEGER) AS horizon, exp(f.a + f.b * (f.ot + h.h)) AS forecast,
       y.value AS actual, abs(exp(f.a + f.b * (f.ot + h.h)) - y.value) / y.value AS ape
FROM f, h JOIN s y ON y.key = f.key AND y.t = f.ot + h.h
