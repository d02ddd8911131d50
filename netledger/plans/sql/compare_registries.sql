with
-- include: log_ranges
, r as (select source, range_begin, range_end, nullif(lower(trim(name, ' ' || chr(9))), '') as name from valid_ranges
        where source in ('registry-east', 'registry-west')
        qualify row_number() over (partition by source, range_begin, range_end order by listed_at desc, valid_ranges.name asc nulls last) = 1),
p as (select range_begin as a from r union select range_end + 1 from r),
s as (select a, lead(a) over (order by a) - 1 as b from p),
-- The narrowest range of each source holds an address.
o as (select a, b, source, name from s join r on a between range_begin and range_end
      qualify row_number() over (partition by a, source order by range_end - range_begin, range_begin) = 1),
c as (select a, b, bool_or(source = 'registry-east') as e, bool_or(source = 'registry-west') as w,
        max(name) filter (where source = 'registry-east') as east_name, max(name) filter (where source = 'registry-west') as west_name
      from o group by a, b),
d as (select a, b, east_name, west_name, case when not w then 'east only' when not e then 'west only'
        when east_name is not distinct from west_name then 'agree' else 'differ' end as status from c),
m as (select *, lag(b) over v + 1 = a and lag(status) over v = status and lag(east_name) over v is not distinct from east_name
        and lag(west_name) over v is not distinct from west_name as same from d window v as (order by a)),
n as (select *, count_if(same is not true) over (order by a) as run from m)
select min(a) as segment_begin, max(b) as segment_end, status, east_name, west_name from n group by run, status, east_name, west_name
