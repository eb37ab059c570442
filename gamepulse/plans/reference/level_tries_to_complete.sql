WITH outcomes AS (
    SELECT DISTINCT * FROM game_events WHERE event IN ('level_completed', 'level_failed') AND level IS NOT NULL
), firsts AS (
    SELECT device_id, level, min(server_time) AS first_time FROM outcomes WHERE event = 'level_completed' GROUP BY ALL
), earlier AS (
    SELECT f.device_id, f.level, count(o.device_id) + 1 AS tries
    FROM firsts AS f LEFT JOIN outcomes AS o
      ON o.device_id = f.device_id AND o.level = f.level AND o.event = 'level_failed' AND o.server_time < f.first_time
    GROUP BY ALL
)
SELECT p.level, CASE WHEN length(country) > 0 THEN country ELSE 'Unknown' END AS country, count(*) AS players,
       count(tries) AS completed_players, count(*) FILTER (WHERE tries = 1) AS first_try_players,
       avg(tries) AS mean_tries, median(tries) AS median_tries
FROM (SELECT DISTINCT device_id, level FROM outcomes) AS p
LEFT JOIN earlier ON earlier.device_id = p.device_id AND earlier.level = p.level
LEFT JOIN devices ON devices.device_id = p.device_id
GROUP BY ALL
