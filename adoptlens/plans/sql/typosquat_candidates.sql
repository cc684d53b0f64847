-- Projects whose name is one typo away from a far busier project's.
WITH names AS (
  SELECT regexp_replace(lower(regexp_replace(project, '^\s+|\s+$', '', 'g')), '[-_.]+', '-', 'g') AS name,
         COUNT(*) AS n, CAST(MIN(ts) AS DATE) AS first_seen
  FROM download_log WHERE (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi')) GROUP BY 1)
SELECT s.name AS suspect, t.name AS target, s.n AS suspect_downloads, t.n AS target_downloads, s.first_seen
FROM names s JOIN names t ON t.n >= 100 * s.n AND damerau_levenshtein(s.name, t.name) = 1
