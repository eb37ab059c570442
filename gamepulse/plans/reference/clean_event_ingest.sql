-- Per date: rows received, client retries, unusable rows and rows landed.
with spelled as (
  select * replace (
    case when lower(trim(event, e' \t\r\n')) in ('app_start', 'level_started', 'level_completed', 'level_failed')
      then lower(trim(event, e' \t\r\n')) else event end as event)
  from game_events
), copies as (
  select server_date, event, level, count(*) as copies
  from spelled group by device_id, session, server_time, server_date, event, level, param1
), judged as (
  select server_date, copies,
    event = 'app_start' or (event in ('level_started', 'level_completed', 'level_failed') and level is not null) as usable
  from copies
)
select server_date, sum(copies)::bigint as received, sum(copies - 1)::bigint as repeats,
  count(*) filter (not usable) as quarantined, count(*) filter (usable) as landed
from judged group by server_date
