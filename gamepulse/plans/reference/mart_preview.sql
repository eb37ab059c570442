SELECT level, country, level_starts, level_fails, lose_rate_percent,
       (SELECT count(*) FROM {{lose_rate_by_level}}) AS total_rows
FROM {{lose_rate_by_level}}
ORDER BY level NULLS FIRST, country
LIMIT 10
