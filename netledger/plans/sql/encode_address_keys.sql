with
-- include: log_ranges
select printf('%08x', range_begin) || ':' || printf('%08x', range_end) as range_key, range_begin, range_end, name
from valid_ranges
