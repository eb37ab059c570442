SELECT 'retention_by_country.csv' AS file, (SELECT count(*) FROM {{cohort_retention}}) AS row_count,
       'first_date,country,installs,retained_d1,retained_d7,retention_d1,retention_d7,retention_d1_percent,retention_d7_percent' AS columns
UNION ALL
SELECT 'lose_rate_by_level.csv', (SELECT count(*) FROM {{lose_rate_by_level}}),
       'level,country,level_starts,level_fails,lose_rate,lose_rate_percent'
UNION ALL
SELECT 'session_duration_by_number.csv', (SELECT count(*) FROM {{session_duration_by_number}}),
       'session_number,country,sessions_count,avg_session_duration_sec,avg_session_duration_min'
