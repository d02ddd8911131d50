with
-- include: tasks
, t as (
  select stage, job_id, stage_no, task_no, count(*) as a, count_if(state = 'FAILED') as f, count_if(state = 'KILLED') as k
  from att group by stage, job_id, stage_no, task_no
)
select stage, cast(sum(a) as bigint) as attempts, cast(sum(f) as bigint) as failed, cast(sum(k) as bigint) as killed,
  cast(count(*) as bigint) as tasks, cast(count_if(a > 1) as bigint) as retried_tasks,
  count_if(a > 1) / count(*) as retry_rate
from t group by stage
