SELECT week_start, installs, retained_d1, retained_d7,
       round_even(CAST(retained_d1 AS DOUBLE) / installs * 100 * 100, 0) / 100 AS retention_d1_percent,
       round_even(CAST(retained_d7 AS DOUBLE) / installs * 100 * 100, 0) / 100 AS retention_d7_percent
FROM (
    SELECT CAST(date_trunc('week', first_date) AS DATE) AS week_start, count(*) AS installs,
           count(*) FILTER (WHERE list_contains(dates, first_date + 1)) AS retained_d1,
           count(*) FILTER (WHERE list_contains(dates, first_date + 7)) AS retained_d7
    FROM devices GROUP BY 1
)
