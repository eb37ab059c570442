-- Counts the players of every instant at which someone starts to play or a date begins.
WITH spans AS (
    SELECT s.device_id, session_start AS s, session_end AS e, CASE WHEN length(country) > 0 THEN country ELSE 'Unknown' END AS country
    FROM {{session_spans}} AS s LEFT JOIN devices AS d ON d.device_id = s.device_id
    WHERE session_duration_sec BETWEEN 10 AND 14400
), instants AS (
    SELECT s AS instant FROM spans
    UNION
    SELECT CAST(CAST(e AS DATE) AS TIMESTAMP) FROM spans WHERE CAST(e AS DATE) > CAST(s AS DATE)
), counts AS (
    SELECT instant, country, count(DISTINCT device_id) AS players
    FROM instants JOIN spans ON instant BETWEEN s AND e
    GROUP BY GROUPING SETS ((instant, country), (instant))
)
SELECT CAST(instant AS DATE) AS play_date, country, max(players) AS peak_players, arg_max(instant, (players, -epoch_us(instant))) AS peak_at
FROM counts GROUP BY ALL
