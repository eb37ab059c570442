SELECT * FROM {{session_spans}} ORDER BY device_id, session_start, session LIMIT 20
