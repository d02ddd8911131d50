with
-- include: log_ranges
, ranges as (select distinct range_begin, range_end, name from valid_ranges),
lines as (select distinct on (file_name, "offset") file_name, "offset", ip from valid_log)
select r.range_begin, r.range_end, r.name,
  cast(count(l.ip) as bigint) as hits, cast(count(distinct l.ip) as bigint) as clients
from ranges r left join lines l on l.ip between r.range_begin and r.range_end
group by r.range_begin, r.range_end, r.name
