with
-- include: tasks
, a as (select tracker, started_at as s, finished_at as f from att where finished_at > started_at),
running as (
  select x.tracker, x.s, count(*) as n from (select distinct tracker, s from a) x
  join a y on y.tracker = x.tracker and y.s <= x.s and y.f > x.s group by all
),
peak as (select tracker, n, s from running qualify row_number() over (partition by tracker order by n desc, s) = 1),
reach as (select *, max(f) over (partition by tracker order by s, f rows between unbounded preceding and 1 preceding) as r from a),
busy as (
  select tracker, count(*) as attempts, sum(greatest(epoch_us(f) - epoch_us(greatest(s, coalesce(r, s))), 0)) as us
  from reach group by tracker
)
select tracker, cast(attempts as bigint) as attempts, cast(n as bigint) as peak_running, s as peak_at, cast(us // 1000000 as bigint) as busy_seconds
from busy join peak using (tracker)
