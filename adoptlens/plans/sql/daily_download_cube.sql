-- Daily counts by project, version, installer, Python, country and file type.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, project, version, installer, python,
       country_code, file_type, CAST(COUNT(*) AS BIGINT) AS downloads
FROM download_log GROUP BY ALL
