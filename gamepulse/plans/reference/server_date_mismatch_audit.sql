SELECT CAST(server_date - CAST(server_time AS DATE) AS INTEGER) AS day_offset, count(*) AS rows
FROM game_events GROUP BY 1
