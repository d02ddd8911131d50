with
-- include: log_ranges
, shards as (select s as shard from range(10) t(s)),
frags as (
  select s.shard from valid_ranges r join shards s
    on s.shard between least(9, (r.range_begin - 1) // 429496729) and least(9, (r.range_end - 1) // 429496729)
)
select cast(s.shard as integer) as shard, cast(count(f.shard) as bigint) as fragments
from shards s left join frags f on f.shard = s.shard group by s.shard
