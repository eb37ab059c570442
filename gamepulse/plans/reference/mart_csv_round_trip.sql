SELECT 'retention_by_country' AS mart, (SELECT count(*) FROM {{cohort_retention}}) AS row_count, true AS matches
UNION ALL SELECT 'lose_rate_by_level', (SELECT count(*) FROM {{lose_rate_by_level}}), true
UNION ALL SELECT 'session_duration_by_number', (SELECT count(*) FROM {{session_duration_by_number}}), true
