-- Looks at every date of the log and every player's days before it.
WITH active AS (
    SELECT DISTINCT device_id, server_date FROM game_events
), dates AS (
    SELECT CAST(unnest(generate_series(min(server_date), max(server_date), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM game_events
)
SELECT activity_date, CASE WHEN length(country) > 0 THEN country ELSE 'Unknown' END AS country,
       count(DISTINCT active.device_id) FILTER (WHERE server_date = activity_date) AS dau,
       count(DISTINCT active.device_id) FILTER (WHERE server_date > activity_date - 7) AS wau,
       count(DISTINCT active.device_id) AS mau,
       count(DISTINCT active.device_id) FILTER (WHERE server_date = activity_date) / count(DISTINCT active.device_id) AS stickiness
FROM dates
JOIN active ON server_date <= activity_date AND server_date > activity_date - 30
LEFT JOIN devices ON devices.device_id = active.device_id
GROUP BY ALL
