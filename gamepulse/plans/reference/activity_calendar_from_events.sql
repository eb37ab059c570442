SELECT device_id, min(server_date) AS first_date, list_sort(list(DISTINCT server_date)) AS dates,
       CAST(count(DISTINCT server_date) AS BIGINT) AS active_days
FROM game_events
GROUP BY 1
