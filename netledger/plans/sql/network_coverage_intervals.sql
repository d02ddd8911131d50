with
-- include: log_ranges
, iv as (select distinct range_begin as b, range_end as e from valid_ranges),
marked as (
  select *, case when max(e) over (order by b, e rows between unbounded preceding and 1 preceding) + 1 >= b
                 then 0 else 1 end as starts
  from iv
),
grouped as (select *, sum(starts) over (order by b, e rows between unbounded preceding and current row) as g from marked)
select min(b) as interval_begin, max(e) as interval_end, max(e) - min(b) + 1 as addresses, cast(count(*) as bigint) as ranges
from grouped group by g
