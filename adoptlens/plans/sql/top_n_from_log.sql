-- Monthly top 100 projects of the whole log by row count.
WITH c AS (
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, project,
         CAST(COUNT(*) AS BIGINT) AS downloads
  FROM download_log GROUP BY 1, 2),
r AS (SELECT month, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY downloads DESC, project) AS INTEGER) AS rank,
             project, downloads FROM c)
SELECT * FROM r WHERE rank <= 100
