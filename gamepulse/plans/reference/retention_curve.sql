-- Exact-day retention for days 1..30 of every cohort.
SELECT first_date, country, CAST(d AS INTEGER) AS day, count(*) AS installs,
       count(*) FILTER (WHERE list_contains(dates, first_date + CAST(d AS INTEGER))) AS retained,
       round_even(CAST(count(*) FILTER (WHERE list_contains(dates, first_date + CAST(d AS INTEGER))) AS DOUBLE)
                  / count(*) * 100 * 100, 0) / 100 AS retention_percent
FROM (SELECT first_date, coalesce(nullif(country, ''), 'Unknown') AS country, dates FROM devices) AS p,
     range(1, 31) AS r(d)
GROUP BY 1, 2, 3
