-- Duration counts whole-second boundaries: floor of each end in epoch seconds.
SELECT device_id, session, min(server_time) AS session_start, max(server_time) AS session_end,
       epoch_us(max(server_time)) // 1000000 - epoch_us(min(server_time)) // 1000000 AS session_duration_sec
FROM game_events
GROUP BY 1, 2
