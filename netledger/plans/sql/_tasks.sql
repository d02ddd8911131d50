-- One row per attempt id.
att as (select distinct on (attempt_id) * from task_attempts)
