-- All-time downloads per cohort package and installer, mirrors included.
SELECT project AS package, installer, CAST(COUNT(*) AS BIGINT) AS downloads
FROM download_log WHERE project IN (SELECT package FROM cohort)
GROUP BY 1, 2 ORDER BY package, downloads DESC
