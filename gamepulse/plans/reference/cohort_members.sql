SELECT device_id, dates,
       coalesce(list_contains(dates, DATE '2026-03-24'), false) AS retained_d1,
       coalesce(list_contains(dates, DATE '2026-03-30'), false) AS retained_d7
FROM devices
WHERE first_date = DATE '2026-03-23' AND coalesce(nullif(country, ''), 'Unknown') = 'US'
