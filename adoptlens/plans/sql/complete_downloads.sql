-- The replayed monthly downloads with estimates in the holes of each package.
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
         CAST(json_extract(e, '$.download_count') AS BIGINT) AS download_count FROM ent),
facts AS (SELECT month, project AS package, SUM(download_count)::DOUBLE AS v FROM rows
          WHERE project IN (SELECT package FROM cohort) GROUP BY ALL),
lines AS (SELECT *, LEAD(month) OVER w AS m1, LEAD(v) OVER w AS v1 FROM facts WINDOW w AS (PARTITION BY package ORDER BY month)),
holes AS (SELECT CAST(h AS DATE) AS hole, * FROM (
  SELECT unnest(generate_series(month + INTERVAL 1 MONTH, m1 - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS h, * FROM lines)),
cutoffs AS (SELECT month AS hole, MIN(download_count) AS cutoff FROM rows GROUP BY ALL)
SELECT month, package, v AS downloads, FALSE AS estimated FROM facts
UNION ALL
SELECT hole, package, LEAST(CASE WHEN v > 0 AND v1 > 0 THEN v * pow(v1 / v, date_diff('month', month, hole) / date_diff('month', month, m1)) ELSE 0 END, cutoff), TRUE
FROM holes LEFT JOIN cutoffs USING (hole)
