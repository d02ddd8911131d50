with
-- include: log_ranges
, shards as (
  select s as shard,
    case when s = 0 then 0 else s * 429496729 + 1 end as first_addr,
    case when s = 9 then 4294967295 else (s + 1) * 429496729 end as last_addr
  from range(10) t(s)
)
select cast(s.shard as integer) as shard, greatest(r.range_begin, s.first_addr) as frag_begin,
  least(r.range_end, s.last_addr) as frag_end, r.range_begin, r.range_end, r.name
from valid_ranges r join shards s
  on s.shard between least(9, (r.range_begin - 1) // 429496729) and least(9, (r.range_end - 1) // 429496729)
