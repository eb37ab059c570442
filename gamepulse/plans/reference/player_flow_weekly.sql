-- Sets of players per week, compared with the sets of the week before and of all earlier weeks.
WITH active AS (
    SELECT DISTINCT e.device_id, CASE WHEN length(country) > 0 THEN country ELSE 'Unknown' END AS country,
           CAST(date_trunc('week', server_date) AS DATE) AS week_start
    FROM game_events AS e LEFT JOIN devices AS d ON d.device_id = e.device_id
), weeks AS (
    SELECT country, week_start FROM active
    UNION
    SELECT country, week_start + 7 FROM active WHERE week_start < (SELECT max(week_start) FROM active)
), flags AS (
    SELECT w.week_start, w.country, a.device_id,
           bool_or(a.week_start = w.week_start) AS here, bool_or(a.week_start = w.week_start - 7) AS last_week, count(*) AS times
    FROM weeks AS w JOIN active AS a ON a.country = w.country AND a.week_start <= w.week_start
    GROUP BY ALL
)
SELECT week_start, country, count(*) FILTER (WHERE here) AS active_players,
       count(*) FILTER (WHERE here AND times = 1) AS new_players, count(*) FILTER (WHERE here AND last_week) AS retained_players,
       count(*) FILTER (WHERE here AND NOT last_week AND times > 1) AS returned_players,
       count(*) FILTER (WHERE last_week AND NOT here) AS lapsed_players
FROM flags GROUP BY ALL
