SELECT event, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS extra_copies,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT device_id, session, server_time, server_date, event, level, param1, count(*) AS n
      FROM game_events GROUP BY ALL)
GROUP BY 1
