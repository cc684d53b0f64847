-- Refresh flag and period month of every revision.
SELECT seq, archive, sha, authored,
       CASE WHEN archive = 'downloads' THEN regexp_matches(message, '(?m)^Deploy') ELSE archive = 'stars' END AS is_refresh,
       CASE WHEN archive = 'downloads' THEN CAST(date_trunc('month', authored - INTERVAL 15 DAY) AS DATE)
            WHEN archive = 'stars' THEN CAST(date_trunc('month', authored) AS DATE) END AS month,
       CASE WHEN archive = 'downloads' THEN CAST(date_trunc('month', authored - INTERVAL 15 DAY) AS DATE)
            WHEN archive = 'stars' THEN CAST(date_trunc('month', authored) AS DATE) END >= DATE '2019-01-01' AS in_range
FROM revision_log
