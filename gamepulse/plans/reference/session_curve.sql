SELECT session_number, country, sessions_count, avg_session_duration_min AS avg_minutes
FROM {{session_duration_by_number}}
WHERE sessions_count >= 50 AND session_number BETWEEN 1 AND 50
