SELECT server_date, count(*) AS rows, count(DISTINCT device_id) AS devices FROM game_events GROUP BY 1
