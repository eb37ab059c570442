SELECT count(*) AS spans,
       count(*) FILTER (WHERE session_duration_sec < 10) AS too_short,
       count(*) FILTER (WHERE session_duration_sec BETWEEN 10 AND 14400) AS valid,
       count(*) FILTER (WHERE session_duration_sec > 14400) AS too_long,
       count(*) FILTER (WHERE session_start = session_end) AS single_time
FROM {{session_spans}}
