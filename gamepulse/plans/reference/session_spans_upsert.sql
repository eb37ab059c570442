SELECT * FROM {{session_spans}}
