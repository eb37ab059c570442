SELECT * FROM {{session_duration_by_number}}
