SELECT mart, row_count, distinct_keys, blank_country_rows,
       distinct_keys = row_count AND blank_country_rows = 0 AS passed
FROM (
    SELECT 'retention_by_country' AS mart, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT first_date, country FROM {{cohort_retention}})) AS distinct_keys,
           count(*) FILTER (WHERE coalesce(country, '') = '') AS blank_country_rows
    FROM {{cohort_retention}}
    UNION ALL
    SELECT 'lose_rate_by_level', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT level, country FROM {{lose_rate_by_level}})),
           count(*) FILTER (WHERE coalesce(country, '') = '')
    FROM {{lose_rate_by_level}}
    UNION ALL
    SELECT 'session_duration_by_number', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT session_number, country FROM {{session_duration_by_number}})),
           count(*) FILTER (WHERE coalesce(country, '') = '')
    FROM {{session_duration_by_number}}
)
