WITH ev AS (SELECT device_id, min(server_date) AS ev_first, list(DISTINCT server_date) AS ev_dates
            FROM game_events GROUP BY 1)
SELECT coalesce(d.device_id, e.device_id) AS device_id,
       CASE WHEN d.first_date IS NULL THEN e.ev_first
            WHEN e.ev_first IS NULL THEN d.first_date
            ELSE least(d.first_date, e.ev_first) END AS first_date,
       list_sort(list_distinct(list_concat(list_filter(coalesce(d.dates, []), lambda x: x IS NOT NULL),
                                           coalesce(e.ev_dates, [])))) AS dates,
       d.country
FROM devices AS d FULL OUTER JOIN ev AS e ON d.device_id = e.device_id
