SELECT session_number, country, count(*) AS sessions_count,
       avg(session_duration_sec) AS avg_session_duration_sec,
       avg(session_duration_sec) / 60.0 AS avg_session_duration_min
FROM {{numbered_sessions}}
GROUP BY 1, 2
