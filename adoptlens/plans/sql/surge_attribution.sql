-- Each cohort package's gain over the latest three months, per client profile.
WITH counted AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, project AS package, installer, python, country_code
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AND project IN (SELECT package FROM cohort)
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))),
ends AS (SELECT MAX(month) AS month_end, CAST(MAX(month) - INTERVAL 3 MONTH AS DATE) AS month_base FROM counted),
profiles AS (
  SELECT package, installer, python, country_code,
         COUNT(*) FILTER (WHERE month = month_base) AS base_downloads, COUNT(*) FILTER (WHERE month = month_end) AS end_downloads
  FROM counted, ends WHERE month IN (month_base, month_end) GROUP BY ALL),
gains AS (SELECT *, end_downloads - base_downloads AS gain FROM profiles)
SELECT *, gain / NULLIF(SUM(gain) OVER (PARTITION BY package), 0) AS gain_share,
       RANK() OVER (PARTITION BY package ORDER BY gain DESC) AS gain_rank
FROM gains
