-- Snapshot-based against log-based monthly downloads per month and package.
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
         CAST(json_extract(e, '$.download_count') AS BIGINT) AS download_count FROM ent), f AS (
  SELECT month, project AS package, CAST(SUM(download_count) AS BIGINT) AS snapshot_downloads
  FROM rows WHERE project IN (SELECT package FROM cohort) GROUP BY 1, 2),
m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, project AS package,
         CAST(COUNT(*) AS BIGINT) AS log_downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2)
SELECT COALESCE(f.month, m.month) AS month, COALESCE(f.package, m.package) AS package,
       f.snapshot_downloads, m.log_downloads,
       CASE WHEN m.log_downloads = 0 THEN NULL ELSE f.snapshot_downloads / m.log_downloads END AS ratio
FROM f FULL OUTER JOIN m ON f.month = m.month AND f.package = m.package
