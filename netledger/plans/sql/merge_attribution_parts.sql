with
-- include: log_ranges
, m as (
  select concat_ws('.', (l.ip >> 24) & 255, (l.ip >> 16) & 255, (l.ip >> 8) & 255, l.ip & 255) as ip,
    concat_ws('.', (r.range_begin >> 24) & 255, (r.range_begin >> 16) & 255, (r.range_begin >> 8) & 255, r.range_begin & 255) as range_begin,
    concat_ws('.', (r.range_end >> 24) & 255, (r.range_end >> 16) & 255, (r.range_end >> 8) & 255, r.range_end & 255) as range_end,
    coalesce(r.name, '') as name, l.payload, l.ip as a, r.range_begin as b, r.range_end as e
  from valid_log l join valid_ranges r on l.ip between r.range_begin and r.range_end
)
select cast(row_number() over (order by a, b, e, name, payload) as bigint) as pos, ip, range_begin, range_end, name, payload
from m
