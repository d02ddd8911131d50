with
-- include: log_ranges
, per_name as (select distinct on (name, file_name, "offset") name, file_name, "offset", ip, bytes from attributed)
select name, cast(count(*) as bigint) as requests, cast(count(distinct ip) as bigint) as clients,
  cast(coalesce(sum(bytes), 0) as bigint) as bytes
from per_name group by name
