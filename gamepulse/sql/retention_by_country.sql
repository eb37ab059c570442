-- Cohort retention by install date and country, for installs from :start_date
-- to :end_date inclusive. A player is retained on day N when the activity
-- calendar holds exactly first_date + N. NULL or empty countries are grouped as
-- 'Unknown'; the grouping uses that expression, not the raw column.
SELECT
    first_date,
    cohort_country AS country,
    installs,
    retained_d1,
    retained_d7,
    try_divide(CAST(retained_d1 AS DOUBLE), CAST(installs AS DOUBLE)) AS retention_d1,
    try_divide(CAST(retained_d7 AS DOUBLE), CAST(installs AS DOUBLE)) AS retention_d7,
    rint(try_divide(CAST(retained_d1 AS DOUBLE), CAST(installs AS DOUBLE)) * 100 * 100) / 100 AS retention_d1_percent,
    rint(try_divide(CAST(retained_d7 AS DOUBLE), CAST(installs AS DOUBLE)) * 100 * 100) / 100 AS retention_d7_percent
FROM (
    SELECT
        first_date,
        coalesce(nullif(country, ''), 'Unknown') AS cohort_country,
        count(1) AS installs,
        count_if(array_contains(dates, date_add(first_date, 1))) AS retained_d1,
        count_if(array_contains(dates, date_add(first_date, 7))) AS retained_d7
    FROM devices
    WHERE first_date BETWEEN :start_date AND :end_date
    GROUP BY first_date, coalesce(nullif(country, ''), 'Unknown')
) AS cohorts
ORDER BY first_date, country
