-- Numbers each session's rows at a level; an outcome belongs to a start with the number before it.
WITH numbered AS (
    SELECT device_id, session, level, event = 'level_started' AS starts, replace(event, 'level_', '') AS result, server_time,
           row_number() OVER (PARTITION BY device_id, session, level ORDER BY server_time, event = 'level_started', event) AS place
    FROM (SELECT DISTINCT * FROM game_events WHERE event IN ('level_started', 'level_completed', 'level_failed') AND level IS NOT NULL)
)
SELECT coalesce(s.device_id, o.device_id) AS device_id, coalesce(s.session, o.session) AS session, coalesce(s.level, o.level) AS level,
       s.server_time AS started_at, o.server_time AS ended_at, coalesce(o.result, 'abandoned') AS result
FROM (FROM numbered WHERE starts) AS s
FULL JOIN (FROM numbered WHERE NOT starts) AS o
  ON o.device_id = s.device_id AND o.session IS NOT DISTINCT FROM s.session AND o.level = s.level AND o.place = s.place + 1
