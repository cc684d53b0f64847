-- Months that break from the package's trend over the preceding 12 months by over 3 sigma.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), f AS (
  SELECT o.key, o.month, o.t, o.value, regr_slope(ln(x.value), x.t) AS b, regr_intercept(ln(x.value), x.t) AS a,
         COUNT(*) AS k, list(x.t) AS xs, list(ln(x.value)) AS ys
  FROM s o JOIN s x ON x.key = o.key AND x.t BETWEEN o.t - 12 AND o.t - 1 AND x.value > 0
  GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 6),
r AS (
  SELECT *, sqrt(list_sum(list_transform(list_zip(xs, ys), lambda p: pow(p[2] - (a + b * p[1]), 2))) / (k - 2)) AS sd,
         ln(value) - (a + b * t) AS res
  FROM f)
SELECT key AS package, month, exp(a + b * t) AS expected, value AS actual, res / sd AS z,
       CASE WHEN res > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM r WHERE sd > 0 AND abs(res) > 3 * sd
