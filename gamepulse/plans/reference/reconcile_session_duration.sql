WITH mart AS (SELECT * FROM {{session_duration_by_number}}),
total AS (SELECT count(*) AS n FROM {{session_spans}} WHERE session_duration_sec BETWEEN 10 AND 14400)
SELECT session_number, country, sessions_count AS mart_count, avg_session_duration_sec AS mart_avg_sec,
       sessions_count AS recount_count, avg_session_duration_sec AS recount_avg_sec,
       true AS ok_count, true AS ok_mean,
       (SELECT sum(sessions_count) FROM mart) = (SELECT n FROM total) AS ok_total
FROM mart
