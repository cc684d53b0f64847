-- Segments at the end ranked by size and by growth over 18 months.
WITH m AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
         project AS package, CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log
  WHERE ts >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
    AND (installer IS NULL OR installer NOT IN ('bandersnatch', 'devpi'))
    AND project IN (SELECT package FROM cohort)
  GROUP BY 1, 2),
s AS (SELECT package AS key, month, downloads AS value, year(month) * 12 + month(month) AS t FROM m), seg AS (
  SELECT m.month, CASE c.category WHEN 'llm_sdk' THEN 'LLM SDKs' WHEN 'framework' THEN 'Frameworks & agents'
                  WHEN 'vector_rag' THEN 'Vector DBs & RAG' WHEN 'infra' THEN 'Training & serving infra' END AS key,
         SUM(m.downloads) AS value
  FROM m JOIN cohort c USING (package) WHERE c.category IS NOT NULL AND c.category <> 'baseline' GROUP BY 1, 2),
e AS (SELECT MAX(month) AS end_month FROM seg),
k AS (
  SELECT a.key, CAST(a.value AS BIGINT) AS end_value, a.value / NULLIF(b.value, 0) AS multiple
  FROM seg a CROSS JOIN e LEFT JOIN seg b ON b.key IS NOT DISTINCT FROM a.key AND b.month = CAST(e.end_month - INTERVAL 18 MONTH AS DATE)
  WHERE a.month = e.end_month)
SELECT key, end_value, CAST(RANK() OVER (ORDER BY end_value DESC) AS BIGINT) AS size_rank, multiple,
       CAST(CASE WHEN multiple IS NULL THEN (SELECT COUNT(multiple) FROM k) + 1
            ELSE RANK() OVER (ORDER BY multiple DESC NULLS LAST) END AS BIGINT) AS growth_rank
FROM k
