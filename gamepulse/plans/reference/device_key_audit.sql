SELECT count(*) AS rows, count(DISTINCT device_id) AS distinct_devices,
       (SELECT count(*) FROM (SELECT device_id FROM devices GROUP BY 1 HAVING count(*) > 1)) AS repeated_devices,
       (SELECT count(*) FROM (SELECT device_id FROM devices GROUP BY 1 HAVING count(*) > 1)) = 0 AS passed
FROM devices
