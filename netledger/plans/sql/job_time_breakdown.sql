with
-- include: tasks
, a as (select job_id, started_at as s, finished_at as f, state = 'SUCCEEDED' as ok from att where finished_at > started_at),
p as (select job_id, s as t from a union select job_id, f from a),
g as (select job_id, t, lead(t) over (partition by job_id order by t) as u from p),
k as (
  select g.job_id, g.t, epoch_us(g.u) - epoch_us(g.t) as us, count(a.s) as running, count(a.s) filter (where a.ok) as useful
  from g left join a on a.job_id = g.job_id and a.s <= g.t and a.f >= g.u where g.u is not null group by all
)
select job_id, cast(sum(us) as bigint) as total_us, cast(coalesce(sum(us) filter (where useful > 0), 0) as bigint) as useful_us,
  cast(coalesce(sum(us) filter (where useful = 0 and running > 0), 0) as bigint) as lost_us,
  cast(coalesce(sum(us) filter (where running = 0), 0) as bigint) as idle_us
from k group by job_id
