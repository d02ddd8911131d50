with
-- include: tasks
, e as (select job_id, attempt_id, unnest(counters) as c from att where state = 'SUCCEEDED')
select job_id, c."group" as "group", c.name as name, cast(sum(cast(c.value as hugeint)) as bigint) as value,
  cast(count(distinct attempt_id) as bigint) as attempts
from e where c."group" is not null and c.name is not null and c.value is not null
group by job_id, c."group", c.name
