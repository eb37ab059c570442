SELECT level, level_starts, level_fails,
       CAST(level_fails AS DOUBLE) / level_starts AS lose_rate,
       round_even(CAST(level_fails AS DOUBLE) / level_starts * 100 * 100, 0) / 100 AS lose_rate_percent
FROM (
    SELECT level, count(*) FILTER (WHERE event = 'level_started') AS level_starts,
           count(*) FILTER (WHERE event = 'level_failed') AS level_fails
    FROM game_events GROUP BY 1
)
WHERE level_starts > 0
