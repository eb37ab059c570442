WITH ev AS (SELECT device_id, min(server_date) AS ev_first, list(DISTINCT server_date) AS ev_dates
            FROM game_events GROUP BY 1),
j AS (
    SELECT d.device_id, d.first_date,
           list_distinct(list_filter(coalesce(d.dates, []), lambda x: x IS NOT NULL)) AS stored,
           coalesce(e.ev_dates, []) AS seen, e.ev_first
    FROM devices AS d LEFT JOIN ev AS e ON d.device_id = e.device_id
)
SELECT device_id,
       CAST(len(stored) AS BIGINT) AS table_days,
       CAST(len(seen) AS BIGINT) AS event_days,
       CAST(len(list_filter(seen, lambda x: NOT list_contains(stored, x))) AS BIGINT) AS only_in_events,
       CAST(len(list_filter(stored, lambda x: NOT list_contains(seen, x))) AS BIGINT) AS only_in_table,
       first_date = ev_first AS first_date_matches
FROM j
