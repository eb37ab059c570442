SELECT week_start, installs, retained_d1, retained_d7,
       round_even(CAST(retained_d1 AS DOUBLE) / installs * 100 * 100, 0) / 100 AS pooled_d1_percent,
       round_even(CAST(retained_d7 AS DOUBLE) / installs * 100 * 100, 0) / 100 AS pooled_d7_percent,
       cohorts, avg_d1_percent, avg_d7_percent
FROM (
    SELECT CAST(date_trunc('week', first_date) AS DATE) AS week_start,
           CAST(sum(installs) AS BIGINT) AS installs,
           CAST(sum(retained_d1) AS BIGINT) AS retained_d1,
           CAST(sum(retained_d7) AS BIGINT) AS retained_d7,
           count(*) FILTER (WHERE installs >= 5) AS cohorts,
           sum(CAST(round_even(retention_d1_percent * 100, 0) AS BIGINT)) FILTER (WHERE installs >= 5)
               / nullif(count(*) FILTER (WHERE installs >= 5), 0) / 100 AS avg_d1_percent,
           sum(CAST(round_even(retention_d7_percent * 100, 0) AS BIGINT)) FILTER (WHERE installs >= 5)
               / nullif(count(*) FILTER (WHERE installs >= 5), 0) / 100 AS avg_d7_percent
    FROM {{cohort_retention}}
    WHERE country IN (SELECT country FROM dashboard_countries)
    GROUP BY 1
)
