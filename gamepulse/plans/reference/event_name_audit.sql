SELECT event, count(*) AS rows,
       coalesce(event IN ('app_start', 'level_started', 'level_completed', 'level_failed'), false) AS known
FROM game_events GROUP BY 1
