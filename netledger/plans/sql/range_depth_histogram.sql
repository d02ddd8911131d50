with
-- include: log_ranges
, depths as (
  select a.range_begin, a.range_end, a.name, a.source, a.listed_at,
    (select count(*) from valid_ranges b where a.range_begin between b.range_begin and b.range_end) as depth
  from valid_ranges a
)
select cast(depth as bigint) as depth, cast(count(*) as bigint) as ranges from depths group by depth
