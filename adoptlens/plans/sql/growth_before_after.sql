-- Slope and compound monthly growth before and after 2022-12-01.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), x AS (SELECT *, CASE WHEN month <= DATE '2022-12-01' THEN 'before' ELSE 'after' END AS side FROM s)
SELECT key, side, CAST(COUNT(*) AS BIGINT) AS n,
       CASE WHEN COUNT(DISTINCT t) >= 2 THEN regr_slope(value, t) END AS slope,
       CASE WHEN COUNT(CASE WHEN value > 0 THEN t END) >= 2
            THEN exp(regr_slope(CASE WHEN value > 0 THEN ln(value) END, t)) - 1 END AS monthly_growth
FROM x GROUP BY key, side
