with
-- include: log_ranges
, per_name as (
  select distinct on (name, file_name, "offset") name, file_name, "offset",
    date_trunc('hour', request_time) as hour, substr(status, 1, 1) || 'xx' as status_class
  from attributed where request_time is not null and status is not null
)
select name, hour, status_class, cast(count(*) as bigint) as requests from per_name group by name, hour, status_class
