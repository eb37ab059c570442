WITH players AS (SELECT device_id, coalesce(nullif(country, ''), 'Unknown') AS country FROM devices),
installs AS (SELECT country, count(*) AS installs FROM players GROUP BY 1),
opened AS (
    SELECT p.country, count(*) AS players
    FROM (SELECT DISTINCT device_id FROM game_events WHERE event = 'app_start') AS e JOIN players AS p USING (device_id)
    GROUP BY 1
),
per_level AS (
    SELECT p.country, e.level,
           count(*) FILTER (WHERE e.started) AS started, count(*) FILTER (WHERE e.completed) AS completed
    FROM (SELECT device_id, level, bool_or(event = 'level_started') AS started, bool_or(event = 'level_completed') AS completed
          FROM game_events WHERE event IN ('level_started', 'level_completed') AND level >= 1 GROUP BY 1, 2) AS e
    JOIN players AS p USING (device_id)
    GROUP BY 1, 2
),
stages AS (
    SELECT country, 0 AS step, 'install' AS stage, CAST(NULL AS INTEGER) AS level, installs AS players FROM installs
    UNION ALL SELECT country, 1, 'app_start', NULL, players FROM opened
    UNION ALL SELECT country, level * 2, 'level_started', level, started FROM per_level
    UNION ALL SELECT country, level * 2 + 1, 'level_completed', level, completed FROM per_level
)
SELECT s.country, CAST(s.step AS BIGINT) AS step, s.stage, s.level, CAST(s.players AS BIGINT) AS players,
       CAST(i.installs AS BIGINT) AS installs,
       round_even(CAST(s.players AS DOUBLE) / i.installs * 100 * 100, 0) / 100 AS percent_of_installs
FROM stages AS s JOIN installs AS i USING (country)
