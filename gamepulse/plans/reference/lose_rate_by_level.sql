-- Starts and fails come from separate pivots of per-country event counts; a level without a start has no rate.
WITH homes AS (
    SELECT device_id, CASE WHEN length(country) > 0 THEN country ELSE 'Unknown' END AS country FROM devices
), starts AS (
    SELECT level, coalesce(country, 'Unknown') AS country, count(*) AS level_starts
    FROM (FROM game_events WHERE event = 'level_started') LEFT JOIN homes USING (device_id) GROUP BY ALL
), fails AS (
    SELECT level, coalesce(country, 'Unknown') AS country, count(*) AS n
    FROM (FROM game_events WHERE event = 'level_failed') LEFT JOIN homes USING (device_id) GROUP BY ALL
), both_counts AS (
    SELECT s.*, coalesce(n, 0) AS level_fails
    FROM starts AS s LEFT JOIN fails AS f ON f.level IS NOT DISTINCT FROM s.level AND f.country = s.country
)
SELECT *, level_fails / level_starts AS lose_rate, round_even(10000 * (level_fails / level_starts), 0) / 100 AS lose_rate_percent
FROM both_counts
