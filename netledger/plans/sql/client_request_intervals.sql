with
-- include: log_ranges
, t as (select file_name, "offset", ip, request_time from distinct_fields where request_time is not null),
w as (select *, lag(request_time) over (partition by ip order by request_time, file_name, "offset") as prev_request_time from t)
select file_name, "offset", ip, request_time, prev_request_time,
  cast(epoch(request_time) - epoch(prev_request_time) as bigint) as gap_seconds
from w
