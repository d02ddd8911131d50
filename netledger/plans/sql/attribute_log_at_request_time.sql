with
-- include: log_ranges
,
-- include: listings
select file_name, "offset", ip, request_time, range_begin, range_end, name, source, listed_at
from distinct_fields join listings on ip between range_begin and range_end and listed_at <= request_time
qualify row_number() over (partition by file_name, "offset", range_begin, range_end order by listed_at desc) = 1
