-- Months missing from each package's snapshot series, and why.
WITH picks AS (
  SELECT CAST(date_trunc('month', authored - INTERVAL 15 DAY) AS DATE) AS month,
         arg_max(sha, seq) AS sha, MAX(seq) AS seq, arg_max(authored, seq) AS authored
  FROM revision_log
  WHERE archive = 'downloads' AND regexp_matches(message, '(?m)^Deploy')
    AND CAST(date_trunc('month', authored - INTERVAL 15 DAY) AS DATE) >= DATE '2019-01-01'
  GROUP BY 1),
docs AS (
  SELECT p.month, p.sha, CASE WHEN json_valid(a.content) THEN CAST(a.content AS JSON) END AS j
  FROM picks p JOIN pkg_archive a ON a.sha = p.sha AND a.path = 'top-packages-30d.min.json'),
ent AS (
  SELECT month, sha, pos, json_extract(j, '$.rows[' || (pos - 1) || ']') AS e
  FROM (SELECT month, sha, j, unnest(generate_series(1, CAST(json_array_length(j, '$.rows') AS BIGINT))) AS pos
        FROM docs WHERE json_type(j, '$.rows') = 'ARRAY')),
rows AS (
  SELECT month, sha, pos, json_extract_string(e, '$.project') AS project,
         CAST(json_extract(e, '$.download_count') AS BIGINT) AS download_count FROM ent), f AS (SELECT month, project AS key FROM rows WHERE project IN (SELECT package FROM cohort)),
loaded AS (SELECT DISTINCT month FROM docs),
e AS (SELECT MAX(month) AS end_month FROM loaded),
span AS (SELECT key, MIN(month) AS first FROM f GROUP BY key),
cal AS (SELECT key, CAST(unnest(generate_series(first, e.end_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM span, e)
SELECT cal.key, cal.month,
       CASE WHEN cal.month IN (SELECT month FROM loaded) THEN 'below_cutoff' ELSE 'no_snapshot' END AS reason
FROM cal WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.key = cal.key AND f.month = cal.month)
