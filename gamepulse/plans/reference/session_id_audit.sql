-- Numbers visits straight over the raw rows of each player.
WITH gaps AS (
    SELECT device_id, session, server_time,
           server_time - lag(server_time) OVER (PARTITION BY device_id ORDER BY server_time) >= INTERVAL 30 MINUTES AS paused
    FROM game_events
), visits AS (
    SELECT device_id, session, server_time,
           count(*) FILTER (WHERE paused) OVER (PARTITION BY device_id ORDER BY server_time) AS visit
    FROM gaps
), by_session AS (
    SELECT CAST(min(server_time) AS DATE) AS start_date, count(DISTINCT visit) > 1 AS split FROM visits GROUP BY device_id, session
), by_visit AS (
    SELECT CAST(min(server_time) AS DATE) AS start_date, count(DISTINCT session) > 1 AS merged FROM visits GROUP BY device_id, visit
)
SELECT start_date, count(split) AS sessions, count(*) FILTER (WHERE split) AS split_sessions,
       count(merged) AS visits, count(*) FILTER (WHERE merged) AS merged_visits
FROM (SELECT start_date, split, NULL AS merged FROM by_session UNION ALL SELECT start_date, NULL, merged FROM by_visit)
GROUP BY ALL
