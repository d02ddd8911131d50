with
-- include: log_ranges
,
-- include: listings
, r as (select * from listings qualify row_number() over (partition by range_begin, range_end order by listed_at desc) = 1),
p as (select range_begin as a from r union select range_end + 1 from r),
s as (select a, lead(a) over (order by a) - 1 as b from p),
o as (select a, b, range_begin, range_end, name from s join r on a between range_begin and range_end
      qualify row_number() over (partition by a order by range_end - range_begin, range_begin) = 1),
m as (select *, lag(b) over w + 1 is not distinct from a and lag(range_begin) over w = range_begin and lag(range_end) over w = range_end as same
      from o window w as (order by a)),
n as (select *, count_if(same is not true) over (order by a) as run from m)
select min(a) as segment_begin, max(b) as segment_end, range_begin, range_end, name from n group by run, range_begin, range_end, name
