-- Leader among six competing packages at the end, its margin and since when.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), mem AS (SELECT * FROM s WHERE key IN ('chainweave', 'graphflow', 'indexloom', 'promptly', 'tokenwire', 'routerly')),
e AS (SELECT MAX(month) AS end_month FROM s),
top AS (SELECT month, MAX(value) AS v FROM mem GROUP BY month),
led AS (
  SELECT mem.month, MIN(mem.key) AS leader FROM mem JOIN top ON mem.month = top.month AND mem.value = top.v
  GROUP BY mem.month HAVING COUNT(*) = 1),
r AS (SELECT key, value, ROW_NUMBER() OVER (ORDER BY value DESC, key) AS rn FROM mem, e WHERE month = e.end_month),
t2 AS (SELECT MAX(CASE WHEN rn = 1 THEN key END) AS leader, MAX(CASE WHEN rn = 1 THEN value END) AS v1,
              MAX(CASE WHEN rn = 2 THEN key END) AS runner_up, MAX(CASE WHEN rn = 2 THEN value END) AS v2 FROM r),
lo AS (SELECT MAX(led.month) AS last_other FROM led, t2, e WHERE led.leader <> t2.leader AND led.month <= e.end_month),
since AS (SELECT MIN(led.month) AS leading_since FROM led, t2, lo, e
          WHERE led.leader = t2.leader AND led.month <= e.end_month AND (lo.last_other IS NULL OR led.month > lo.last_other))
SELECT t2.leader, t2.runner_up, t2.v1 - t2.v2 AS margin, since.leading_since
FROM t2, since WHERE t2.leader IS NOT NULL AND (t2.v2 IS NULL OR t2.v1 <> t2.v2)
