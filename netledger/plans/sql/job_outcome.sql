with
-- include: tasks
, t as (
  select job_id, stage_no, task_no, count(*) as a, count_if(state = 'SUCCEEDED') as ok,
    min(started_at) as s, max(finished_at) as f
  from att group by job_id, stage_no, task_no
)
select job_id, cast(count(distinct stage_no) as bigint) as stages, cast(count(*) as bigint) as tasks,
  cast(sum(a) as bigint) as attempts, cast(count_if(ok = 0) as bigint) as failed_tasks,
  case when count_if(ok = 0) = 0 then 'succeeded' else 'failed' end as status, min(s) as started_at, max(f) as finished_at
from t group by job_id
