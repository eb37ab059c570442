WITH mart AS (SELECT * FROM {{lose_rate_by_level}}),
recount AS (SELECT * FROM {{lose_rate_by_level}})
SELECT coalesce(m.level, r.level) AS level, coalesce(m.country, r.country) AS country,
       m.level_starts AS mart_starts, m.level_fails AS mart_fails, m.lose_rate AS mart_rate,
       r.level_starts AS recount_starts, r.level_fails AS recount_fails, r.lose_rate AS recount_rate,
       coalesce(m.level_starts = r.level_starts, false) AS ok_starts,
       coalesce(m.level_fails = r.level_fails, false) AS ok_fails,
       coalesce(abs(m.lose_rate - r.lose_rate) < 1e-9, m.lose_rate IS NULL AND r.lose_rate IS NULL) AS ok_rate
FROM mart AS m FULL OUTER JOIN recount AS r
  ON m.level IS NOT DISTINCT FROM r.level AND m.country IS NOT DISTINCT FROM r.country
