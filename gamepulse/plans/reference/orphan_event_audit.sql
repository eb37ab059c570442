SELECT (SELECT count(*) FROM game_events) AS event_rows,
       (SELECT count(*) FROM game_events AS e WHERE NOT EXISTS (SELECT 1 FROM devices AS d WHERE d.device_id = e.device_id)) AS orphan_events,
       (SELECT count(DISTINCT e.device_id) FROM game_events AS e WHERE NOT EXISTS (SELECT 1 FROM devices AS d WHERE d.device_id = e.device_id)) AS orphan_devices,
       (SELECT count(*) FROM devices AS d WHERE NOT EXISTS (SELECT 1 FROM game_events AS e WHERE e.device_id = d.device_id)) AS silent_devices
