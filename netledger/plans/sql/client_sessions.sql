with
-- include: log_ranges
, t as (select *, lag(request_time) over (partition by ip order by request_time) as prev from distinct_fields where request_time is not null),
-- The default frame takes requests of the same second together.
s as (select *, sum(case when prev is null or epoch(request_time) - epoch(prev) > 1800 then 1 else 0 end)
        over (partition by ip order by request_time) as visit from t)
select ip, min(request_time) as started_at, max(request_time) as ended_at, cast(count(*) as bigint) as requests,
  cast(coalesce(sum(bytes), 0) as bigint) as bytes
from s group by ip, visit
