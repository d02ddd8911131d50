with
-- include: tasks
select tracker, cast(count(*) as bigint) as attempts, cast(count_if(state = 'FAILED') as bigint) as failed,
  count_if(state = 'FAILED') / count(*) as failure_rate, cast(count(distinct job_id) as bigint) as jobs
from att group by tracker
