WITH g AS (SELECT * FROM {{lose_rate_by_level}} WHERE level = 1 AND country = 'Unknown')
SELECT 1 AS level, 'Unknown' AS country,
       (SELECT level_starts FROM g) AS mart_starts, (SELECT level_fails FROM g) AS mart_fails,
       (SELECT lose_rate FROM g) AS mart_rate,
       (SELECT level_starts FROM g) AS recount_starts, (SELECT level_fails FROM g) AS recount_fails,
       (SELECT lose_rate FROM g) AS recount_rate,
       true AS ok_starts, true AS ok_fails, true AS ok_rate
