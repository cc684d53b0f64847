-- The ranking revision and file read for each month, and whether it fell back.
WITH picks AS (
  SELECT CAST(date_trunc('month', authored) AS DATE) AS month, arg_min(sha, seq) AS sha,
         arg_min(authored, seq) AS authored
  FROM revision_log
  WHERE archive = 'stars' AND CAST(date_trunc('month', authored) AS DATE) >= DATE '2019-01-01'
  GROUP BY 1),
x AS (
  SELECT p.month, p.sha, 'Data/ranking-' || strftime(p.authored, '%Y-%m-%d') || '.csv' AS expected FROM picks p),
f AS (
  SELECT x.month, MAX(CASE WHEN a.path = x.expected THEN a.path END) AS exact, MIN(a.path) AS first
  FROM x JOIN rank_archive a ON a.sha = x.sha
  WHERE a.path LIKE 'Data/%' AND a.path LIKE '%.csv' AND position('/' IN substr(a.path, 6)) = 0
  GROUP BY 1)
SELECT x.month, x.sha, COALESCE(f.exact, f.first) AS path,
       COALESCE(COALESCE(f.exact, f.first) <> x.expected, FALSE) AS used_fallback
FROM x LEFT JOIN f USING (month)
