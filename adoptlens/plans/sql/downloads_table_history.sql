-- The monthly download table as it stood after every refresh.
WITH refreshes AS (
  SELECT CAST(date_trunc('month', authored - INTERVAL 15 DAY) AS DATE) AS month, seq, r.sha, a.sha IS NOT NULL AS has_file,
         CASE WHEN json_valid(a.content) THEN CAST(a.content AS JSON) END AS j
  FROM revision_log r LEFT JOIN pkg_archive a ON a.sha = r.sha AND a.path = 'top-packages-30d.min.json'
  WHERE archive = 'downloads' AND regexp_matches(message, '(?m)^Deploy')),
parsed AS (
  SELECT *, CASE WHEN json_type(j, '$.rows') = 'ARRAY' THEN CAST(json_extract(j, '$.rows') AS JSON[]) END AS entries
  FROM refreshes WHERE month >= DATE '2019-01-01'),
states AS (
  SELECT *, ROW_NUMBER() OVER w AS k, LEAD(seq) OVER w AS next_seq FROM parsed
  WHERE NOT has_file OR (entries IS NOT NULL AND len(list_filter(entries, lambda e:
    json_type(e, '$.project') IS NULL OR COALESCE(json_type(e, '$.download_count') NOT IN ('UBIGINT', 'BIGINT'), TRUE))) = 0)
  WINDOW w AS (PARTITION BY month ORDER BY seq)),
listed AS (
  SELECT month, seq, k, next_seq, json_extract_string(e, '$.project') AS package, SUM(CAST(json_extract(e, '$.download_count') AS BIGINT)) AS downloads
  FROM (SELECT month, seq, k, next_seq, unnest(entries) AS e FROM states)
  WHERE json_extract_string(e, '$.project') IN (SELECT package FROM cohort) GROUP BY ALL),
runs AS (SELECT *, k - ROW_NUMBER() OVER (PARTITION BY month, package, downloads ORDER BY k) AS run FROM listed)
SELECT month, package, MIN(seq) AS from_seq, NULLIF(arg_max(COALESCE(next_seq, -1), k), -1) AS to_seq, CAST(downloads AS BIGINT) AS downloads
FROM runs GROUP BY month, package, downloads, run
