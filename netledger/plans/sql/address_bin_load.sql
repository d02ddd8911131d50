with
-- include: log_ranges
, l as (select ip >> 16 as bin, count(*) as lines from valid_log group by 1),
r as (select b as bin, count(*) as ranges
      from (select unnest(range(range_begin >> 16, (range_end >> 16) + 1)) as b from valid_ranges) x group by 1),
m as (select l.ip >> 16 as bin, count(*) as matches
      from valid_log l join valid_ranges v on l.ip between v.range_begin and v.range_end group by 1)
select coalesce(l.bin, r.bin) as bin, coalesce(lines, 0) as lines, coalesce(ranges, 0) as ranges,
  coalesce(lines, 0) * coalesce(ranges, 0) as candidate_pairs, coalesce(matches, 0) as matches
from l full join r on l.bin = r.bin left join m on m.bin = coalesce(l.bin, r.bin)
