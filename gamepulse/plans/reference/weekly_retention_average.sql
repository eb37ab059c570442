SELECT CAST(date_trunc('week', first_date) AS DATE) AS week_start, count(*) AS cohorts,
       sum(CAST(round_even(retention_d1_percent * 100, 0) AS BIGINT)) / count(*) / 100 AS avg_retention_d1_percent,
       sum(CAST(round_even(retention_d7_percent * 100, 0) AS BIGINT)) / count(*) / 100 AS avg_retention_d7_percent
FROM {{cohort_retention}}
WHERE installs >= 5
GROUP BY 1
