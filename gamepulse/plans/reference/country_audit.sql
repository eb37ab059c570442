SELECT source, row_count, missing_count, unknown_count, missing_count = 0 AS passed
FROM (
    SELECT 'devices' AS source, count(*) AS row_count,
           count(*) FILTER (WHERE coalesce(country, '') = '') AS missing_count,
           count(*) FILTER (WHERE trim(country, E' \t\r\n') = 'Unknown') AS unknown_count
    FROM devices
    UNION ALL
    SELECT 'retention_by_country', count(*), count(*) FILTER (WHERE coalesce(country, '') = ''),
           count(*) FILTER (WHERE trim(country, E' \t\r\n') = 'Unknown') FROM {{cohort_retention}}
    UNION ALL
    SELECT 'lose_rate_by_level', count(*), count(*) FILTER (WHERE coalesce(country, '') = ''),
           count(*) FILTER (WHERE trim(country, E' \t\r\n') = 'Unknown') FROM {{lose_rate_by_level}}
    UNION ALL
    SELECT 'session_duration_by_number', count(*), count(*) FILTER (WHERE coalesce(country, '') = ''),
           count(*) FILTER (WHERE trim(country, E' \t\r\n') = 'Unknown') FROM {{session_duration_by_number}}
)
