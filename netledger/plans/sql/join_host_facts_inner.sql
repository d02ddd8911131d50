with
-- include: hosts
, j as (
  select i.host, i.fact_id as inventory_fact_id, i.value as inventory_value, o.fact_id as owners_fact_id,
    o.value as owners_value, a.fact_id as alerts_fact_id, a.value as alerts_value
  from inv i join own o on i.host = o.host join alr a on a.host = i.host
),
n as (
  select *, row_number() over (partition by host order by inventory_fact_id, owners_fact_id, alerts_fact_id) as dup_index,
    count(*) over (partition by host) as dup_count
  from j
)
select host, inventory_fact_id, inventory_value, owners_fact_id, owners_value, alerts_fact_id, alerts_value,
  cast(dup_index as bigint) as dup_index, cast(dup_count as bigint) as dup_count,
  case when dup_count > 1 then '[' || dup_index || ' of ' || dup_count || ']' end as dup_label
from n
