SELECT 'devices' AS table_name, count(*) AS row_count FROM devices
UNION ALL SELECT 'game_events', count(*) FROM game_events
UNION ALL SELECT 'dashboard_countries', count(*) FROM dashboard_countries
