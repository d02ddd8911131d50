with n as (
  select *, row_number() over (partition by source, host order by fact_id nulls first, recorded_at nulls first,
      value nulls first) as dup_index,
    count(*) over (partition by source, host) as dup_count
  from host_facts
)
select fact_id, source, host, value, cast(dup_index as bigint) as dup_index, cast(dup_count as bigint) as dup_count,
  case when dup_count > 1 then '[' || dup_index || ' of ' || dup_count || ']' end as dup_label
from n
