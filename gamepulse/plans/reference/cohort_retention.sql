-- Exact-day retention per (install date, normalised country).
SELECT first_date, country, installs, retained_d1, retained_d7,
       CAST(retained_d1 AS DOUBLE) / installs AS retention_d1,
       CAST(retained_d7 AS DOUBLE) / installs AS retention_d7,
       round_even(CAST(retained_d1 AS DOUBLE) / installs * 100 * 100, 0) / 100 AS retention_d1_percent,
       round_even(CAST(retained_d7 AS DOUBLE) / installs * 100 * 100, 0) / 100 AS retention_d7_percent
FROM (
    SELECT first_date, coalesce(nullif(country, ''), 'Unknown') AS country,
           count(*) AS installs,
           count(*) FILTER (WHERE list_contains(dates, first_date + 1)) AS retained_d1,
           count(*) FILTER (WHERE list_contains(dates, first_date + 7)) AS retained_d7
    FROM devices
    GROUP BY 1, 2
)
