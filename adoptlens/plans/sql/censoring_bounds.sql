-- Least and greatest possible downloads of the non-baseline packages per month.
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
members AS (SELECT package FROM cohort WHERE category <> 'baseline'),
listed AS (
  SELECT month, MIN(download_count) AS cutoff,
         COUNT(DISTINCT CASE WHEN project IN (SELECT package FROM members) THEN project END) AS listed,
         CAST(COALESCE(SUM(CASE WHEN project IN (SELECT package FROM members) THEN download_count END), 0) AS BIGINT) AS floor_downloads
  FROM rows GROUP BY month)
SELECT month, cutoff, listed, (SELECT COUNT(*) FROM members) - listed AS unlisted, floor_downloads,
       floor_downloads + ((SELECT COUNT(*) FROM members) - listed) * cutoff AS ceiling_downloads
FROM listed
