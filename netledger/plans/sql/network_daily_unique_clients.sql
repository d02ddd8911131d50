with
-- include: log_ranges
, per_name as (
  select distinct on (name, file_name, "offset") name, file_name, "offset", ip, cast(request_time as date) as day
  from attributed where request_time is not null
)
select day, name, cast(count(distinct ip) as bigint) as clients, cast(count(*) as bigint) as requests
from per_name group by day, name
