with
-- include: log_ranges
,
-- include: listings
, h as (select *, lag(name) over w as previous_name, row_number() over w as n from listings
        window w as (partition by range_begin, range_end order by listed_at))
select range_begin, range_end, listed_at,
  case when n = 1 then 'inserted' when name is not distinct from previous_name then 're-listed' else 'renamed' end as change,
  name, previous_name, source
from h
