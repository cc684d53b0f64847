-- Per labelled month: chosen sha, loaded or skipped, list length and cohort hits.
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
         CAST(json_extract(e, '$.download_count') AS BIGINT) AS download_count FROM ent), hits AS (
  SELECT month, COUNT(*) FILTER (WHERE project IN (SELECT package FROM cohort)) AS matched FROM rows GROUP BY 1)
SELECT p.month, p.sha, CASE WHEN d.sha IS NULL THEN 'skipped' ELSE 'loaded' END AS status,
       CAST(json_array_length(d.j, '$.rows') AS BIGINT) AS snapshot_rows,
       CAST(CASE WHEN d.sha IS NOT NULL THEN COALESCE(h.matched, 0) END AS BIGINT) AS matched
FROM picks p LEFT JOIN docs d USING (month) LEFT JOIN hits h USING (month)
