WITH mart AS (SELECT * FROM {{cohort_retention}}),
recount AS (
    SELECT first_date, coalesce(nullif(country, ''), 'Unknown') AS country, count(*) AS installs,
           CAST(sum(CAST(coalesce(list_contains(dates, first_date + 1), false) AS BIGINT)) AS BIGINT) AS retained_d1,
           CAST(sum(CAST(coalesce(list_contains(dates, first_date + 7), false) AS BIGINT)) AS BIGINT) AS retained_d7
    FROM devices GROUP BY 1, 2
)
SELECT coalesce(m.first_date, r.first_date) AS first_date, coalesce(m.country, r.country) AS country,
       m.installs AS mart_installs, m.retained_d1 AS mart_retained_d1, m.retained_d7 AS mart_retained_d7,
       r.installs AS recount_installs, r.retained_d1 AS recount_retained_d1, r.retained_d7 AS recount_retained_d7,
       coalesce(m.installs = r.installs AND m.retained_d1 = r.retained_d1 AND m.retained_d7 = r.retained_d7, false) AS ok
FROM mart AS m FULL OUTER JOIN recount AS r
  ON m.first_date IS NOT DISTINCT FROM r.first_date AND m.country IS NOT DISTINCT FROM r.country
