SELECT count(DISTINCT level) AS uniq_levels, count(*) FILTER (WHERE level IS NULL) AS null_level_rows
FROM game_events
