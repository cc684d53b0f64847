-- Log names equal to a cohort package only after normalisation.
WITH p AS (SELECT project, CAST(COUNT(*) AS BIGINT) AS rows FROM download_log GROUP BY 1),
norm AS (
  SELECT project, rows,
         regexp_replace(lower(regexp_replace(project, '^\s+|\s+$', '', 'g')), '[-_.]+', '-', 'g') AS n
  FROM p WHERE project NOT IN (SELECT package FROM cohort)),
c AS (
  SELECT DISTINCT package,
         regexp_replace(lower(regexp_replace(package, '^\s+|\s+$', '', 'g')), '[-_.]+', '-', 'g') AS n
  FROM cohort)
SELECT norm.project, c.package, norm.rows FROM norm JOIN c USING (n)
