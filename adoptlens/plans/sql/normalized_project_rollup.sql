-- Monthly downloads per normalised project name and its number of spellings.
SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
       regexp_replace(lower(regexp_replace(project, '^\s+|\s+$', '', 'g')), '[-_.]+', '-', 'g') AS project,
       CAST(COUNT(*) AS BIGINT) AS downloads, CAST(COUNT(DISTINCT project) AS BIGINT) AS spellings
FROM download_log
WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
  AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
GROUP BY 1, 2
