with
-- include: log_ranges
, iv as (select distinct range_begin as b, range_end as e from valid_ranges)
select a.b as a_begin, a.e as a_end, c.b as b_begin, c.e as b_end,
  case when (a.b <= c.b and c.e <= a.e) or (c.b <= a.b and a.e <= c.e) then 'nested' else 'partial' end as relation
from iv a join iv c on (a.b < c.b or (a.b = c.b and a.e < c.e)) and c.b <= a.e
