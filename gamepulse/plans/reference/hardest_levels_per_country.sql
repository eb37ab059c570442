SELECT country, level, level_starts, lose_rate_percent, level_rank
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY country ORDER BY lose_rate_percent DESC) AS level_rank
    FROM {{lose_rate_by_level}}
)
WHERE level_rank <= 10
