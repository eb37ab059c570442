SELECT reason, count(*) AS rows
FROM (
    SELECT CASE
             WHEN NOT coalesce(event IN ('app_start', 'level_started', 'level_completed', 'level_failed'), false)
               THEN 'unknown_event'
             WHEN event IN ('level_started', 'level_completed', 'level_failed') AND level IS NULL
               THEN 'missing_level'
             ELSE 'valid'
           END AS reason
    FROM game_events
)
GROUP BY 1
