SELECT device_rows, mart_installs, bad_cohorts, blank_countries,
       device_rows = mart_installs AND bad_cohorts = 0 AND blank_countries = 0 AS passed
FROM (
    SELECT (SELECT count(*) FROM devices) AS device_rows,
           CAST(sum(installs) AS BIGINT) AS mart_installs,
           count(*) FILTER (WHERE retained_d1 > installs OR retained_d7 > installs
                            OR retained_d1 < 0 OR retained_d7 < 0) AS bad_cohorts,
           count(*) FILTER (WHERE coalesce(country, '') = '') AS blank_countries
    FROM {{cohort_retention}}
)
