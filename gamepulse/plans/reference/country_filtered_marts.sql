WITH sel AS (SELECT DISTINCT country FROM dashboard_countries)
SELECT 'retention_by_country' AS mart, s.country, count(m.country) AS row_count
FROM sel AS s LEFT JOIN {{cohort_retention}} AS m ON m.country = s.country GROUP BY 1, 2
UNION ALL
SELECT 'lose_rate_by_level', s.country, count(m.country)
FROM sel AS s LEFT JOIN {{lose_rate_by_level}} AS m ON m.country = s.country GROUP BY 1, 2
UNION ALL
SELECT 'session_duration_by_number', s.country, count(m.country)
FROM sel AS s LEFT JOIN {{session_duration_by_number}} AS m ON m.country = s.country GROUP BY 1, 2
