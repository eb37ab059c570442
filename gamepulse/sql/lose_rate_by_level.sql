-- Lose rate by level and country: failures per level start. Starts and fails
-- are counted independently (exact event names, repeats included), so a rate
-- can exceed 1. Events are first reduced per player and level, then take the
-- player's country ('Unknown' for NULL, empty or no player row). Groups
-- without a start are dropped.
WITH attempts AS (
    SELECT
        device_id,
        level,
        count_if(event = 'level_started') AS starts,
        count_if(event = 'level_failed') AS fails
    FROM game_events
    WHERE event IN ('level_started', 'level_failed')
    GROUP BY device_id, level
),
per_country AS (
    SELECT
        a.level,
        coalesce(nullif(d.country, ''), 'Unknown') AS level_country,
        sum(a.starts) AS level_starts,
        sum(a.fails) AS level_fails
    FROM attempts AS a
    LEFT JOIN devices AS d ON a.device_id = d.device_id
    GROUP BY a.level, coalesce(nullif(d.country, ''), 'Unknown')
)
SELECT
    level,
    level_country AS country,
    level_starts,
    level_fails,
    try_divide(CAST(level_fails AS DOUBLE), CAST(level_starts AS DOUBLE)) AS lose_rate,
    rint(try_divide(CAST(level_fails AS DOUBLE), CAST(level_starts AS DOUBLE)) * 100 * 100) / 100 AS lose_rate_percent
FROM per_country
WHERE level_starts > 0
ORDER BY level, country
