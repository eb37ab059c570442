-- Mean session length by session number and country. A session is the rows
-- sharing (device_id, session); its duration counts whole-second boundaries
-- between the first and last server_time. Sessions outside 10..14400 seconds
-- are removed first, and the survivors are numbered per player by start time
-- (ties by session id). Numbering runs inside (player, start hour) groups plus
-- a running per-player offset of earlier hours, which is the same numbering
-- without sorting a very active player's whole history in one task.
WITH spans AS (
    SELECT
        device_id,
        session,
        min(server_time) AS session_start,
        unix_timestamp(max(server_time)) - unix_timestamp(min(server_time)) AS session_duration_sec
    FROM game_events
    GROUP BY device_id, session
),
kept AS (
    SELECT device_id, session, session_start, session_duration_sec, date_trunc('HOUR', session_start) AS start_hour
    FROM spans
    WHERE session_duration_sec BETWEEN 10 AND 4 * 3600
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id, start_hour ORDER BY session_start, session) AS pos_in_hour
    FROM kept
),
hour_offsets AS (
    SELECT
        o.device_id,
        o.start_hour,
        o.hour_offset,
        coalesce(nullif(d.country, ''), 'Unknown') AS player_country
    FROM (
        SELECT
            device_id,
            start_hour,
            coalesce(sum(n) OVER (PARTITION BY device_id ORDER BY start_hour
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS hour_offset
        FROM (SELECT device_id, start_hour, count(1) AS n FROM kept GROUP BY device_id, start_hour) AS per_hour
    ) AS o
    LEFT JOIN devices AS d ON o.device_id = d.device_id
)
SELECT
    CAST(o.hour_offset + r.pos_in_hour AS BIGINT) AS session_number,
    o.player_country AS country,
    count(1) AS sessions_count,
    avg(r.session_duration_sec) AS avg_session_duration_sec
FROM ranked AS r
JOIN hour_offsets AS o ON r.device_id = o.device_id AND r.start_hour = o.start_hour
GROUP BY CAST(o.hour_offset + r.pos_in_hour AS BIGINT), o.player_country
ORDER BY session_number, country
