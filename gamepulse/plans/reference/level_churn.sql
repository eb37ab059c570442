WITH furthest AS (
    SELECT device_id, max(level) AS lvl FROM game_events
    WHERE event = 'level_completed' AND level >= 1 GROUP BY 1
),
counts AS (
    SELECT coalesce(nullif(d.country, ''), 'Unknown') AS country, CAST(coalesce(f.lvl, 0) AS INTEGER) AS furthest_level,
           count(*) AS players
    FROM devices AS d LEFT JOIN furthest AS f ON d.device_id = f.device_id
    GROUP BY 1, 2
)
SELECT country, furthest_level, players,
       round_even(CAST(players AS DOUBLE) / sum(players) OVER (PARTITION BY country) * 100 * 100, 0) / 100 AS percent_of_players
FROM counts
