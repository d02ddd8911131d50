with recursive
-- include: log_ranges
, s as materialized (select ip, cast(epoch(request_time) as bigint) as sec, row_number() over (partition by ip order by request_time) as k
                     from distinct_fields where request_time is not null),
-- One request at a time: credit is what the client has before it, 3600 at most.
r as (
  select ip, sec, k, 3600 as credit from s where k = 1
  union all
  select s.ip, s.sec, s.k, least(3600, r.credit - case when r.credit >= 600 then 600 else 0 end + s.sec - r.sec)
  from r join s on s.ip = r.ip and s.k = r.k + 1
)
select ip, count(*) as requests, count_if(credit < 600) as refused,
  make_timestamp(min(sec) filter (where credit < 600) * 1000000) as first_refused_at
from r group by ip
