-- A session's number is its place in the player's ordered list of kept sessions.
WITH players AS (
    SELECT device_id, list(spans ORDER BY session_start, session) AS visits
    FROM {{session_spans}} AS spans
    WHERE session_duration_sec >= 10 AND session_duration_sec <= 14400
    GROUP BY device_id
), places AS (
    SELECT unnest(visits) AS visit, generate_subscripts(visits, 1) AS session_number
    FROM players
)
SELECT visit.device_id, visit.session, visit.session_start, visit.session_end, visit.session_duration_sec,
       session_number, CASE WHEN length(country) > 0 THEN country ELSE 'Unknown' END AS country
FROM places LEFT JOIN devices ON devices.device_id = visit.device_id
