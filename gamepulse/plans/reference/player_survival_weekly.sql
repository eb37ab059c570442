-- One row per player and day at risk.
WITH players AS (
    SELECT first_date, CASE WHEN length(country) > 0 THEN country ELSE 'Unknown' END AS country,
           greatest(first_date, list_max(dates)) AS last_date
    FROM devices
), risks AS (
    SELECT CAST(date_trunc('week', first_date) AS DATE) AS week_start, country, first_date, last_date, unnest(range(1000)) AS day
    FROM players
), days AS (
    SELECT week_start, country, day, count(*) AS at_risk, count(*) FILTER (WHERE first_date + CAST(day AS INTEGER) = last_date) AS lost
    FROM risks
    WHERE first_date + CAST(day AS INTEGER) <= last_date
      AND first_date + CAST(day AS INTEGER) <= (SELECT max(last_date) FROM players) - 14
    GROUP BY ALL
)
SELECT week_start, country, CAST(day AS INTEGER) AS day, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY week_start, country ORDER BY day) AS surviving
FROM days
