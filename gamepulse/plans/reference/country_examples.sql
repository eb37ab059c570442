SELECT * FROM (SELECT 'missing' AS kind, device_id, country FROM devices
               WHERE coalesce(country, '') = '' ORDER BY device_id LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'unknown' AS kind, device_id, country FROM devices
               WHERE trim(country, E' \t\r\n') = 'Unknown' ORDER BY device_id LIMIT 5)
