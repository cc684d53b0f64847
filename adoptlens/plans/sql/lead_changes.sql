-- Months in which the lead among six competing packages changes hands.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), mem AS (SELECT * FROM s WHERE key IN ('chainweave', 'graphflow', 'indexloom', 'promptly', 'tokenwire', 'routerly')),
top AS (SELECT month, MAX(value) AS v FROM mem GROUP BY month),
led AS (
  SELECT mem.month, MIN(mem.key) AS leader FROM mem JOIN top ON mem.month = top.month AND mem.value = top.v
  GROUP BY mem.month HAVING COUNT(*) = 1),
seq AS (SELECT month, leader, LAG(leader) OVER (ORDER BY month) AS prev FROM led)
SELECT month, prev AS old_leader, leader AS new_leader FROM seq WHERE prev IS NOT NULL AND prev <> leader
