SELECT * FROM (
    SELECT level, avg_lose_rate_percent, dense_rank() OVER (ORDER BY avg_lose_rate_percent DESC) AS level_rank
    FROM (
        SELECT level, sum(CAST(round_even(lose_rate_percent * 100, 0) AS BIGINT)) / count(*) / 100 AS avg_lose_rate_percent
        FROM {{lose_rate_by_level}}
        WHERE country IN (SELECT country FROM dashboard_countries)
        GROUP BY 1
    )
)
WHERE level_rank <= 10
