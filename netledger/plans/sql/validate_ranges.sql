with
-- include: log_ranges
select range_key, kind, range_begin, range_end, swapped,
  case kind when 'range' then null when 'point' then 'point key' when 'fragment' then 'fragment key' else 'invalid key' end as reject_reason,
  name, source, listed_at
from decoded
