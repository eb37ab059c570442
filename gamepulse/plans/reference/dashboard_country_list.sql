SELECT country,
       count(*) FILTER (WHERE mart = 'r') AS retention_rows,
       count(*) FILTER (WHERE mart = 'l') AS lose_rate_rows,
       count(*) FILTER (WHERE mart = 's') AS session_rows
FROM (
    SELECT 'r' AS mart, country FROM {{cohort_retention}}
    UNION ALL SELECT 'l', country FROM {{lose_rate_by_level}}
    UNION ALL SELECT 's', country FROM {{session_duration_by_number}}
)
GROUP BY 1
