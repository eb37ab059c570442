SELECT device_id, session, server_time, server_date, event, level, param1 FROM game_events
