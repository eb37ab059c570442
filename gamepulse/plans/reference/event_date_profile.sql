SELECT server_date, count(*) AS events, count(DISTINCT device_id) AS devices,
       count(DISTINCT (device_id, session)) AS sessions,
       count(*) FILTER (WHERE server_time >= CAST(server_date + 1 AS TIMESTAMP) + INTERVAL 1 HOUR) AS late_rows
FROM game_events
GROUP BY 1
