with
-- include: tasks
, st as (
  select job_id, stage_no, any_value(stage) as stage, count(*) as total, count_if(state = 'FAILED') as sf
  from att group by job_id, stage_no
),
fc as (select job_id, stage_no, error_class, count(*) as failures from att where state = 'FAILED'
       group by job_id, stage_no, error_class)
select st.job_id, st.stage_no, st.stage, fc.error_class, cast(coalesce(fc.failures, 0) as bigint) as failures,
  cast(st.total as bigint) as total,
  case when st.sf = 0 then 'complete success' when st.sf = st.total then 'total failure' else 'partial success' end as status
from st left join fc on st.job_id = fc.job_id and st.stage_no = fc.stage_no
