WITH attempts AS (
    SELECT level, event = 'level_completed' AS done, param1 AS sec,
           coalesce(param1 > 0 AND isfinite(param1), false) AS usable
    FROM game_events
    WHERE event IN ('level_completed', 'level_failed')
)
SELECT level,
       count(*) FILTER (WHERE done AND usable) AS completions,
       avg(sec) FILTER (WHERE done AND usable) AS avg_complete_sec,
       quantile_cont(floor(sec), 0.5) FILTER (WHERE done AND usable) AS median_complete_sec,
       count(*) FILTER (WHERE NOT done AND usable) AS fails,
       avg(sec) FILTER (WHERE NOT done AND usable) AS avg_fail_sec,
       quantile_cont(floor(sec), 0.5) FILTER (WHERE NOT done AND usable) AS median_fail_sec,
       count(*) FILTER (WHERE NOT usable) AS invalid_rows
FROM attempts
GROUP BY 1
