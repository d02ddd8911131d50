with
c as (
  select host, count_if(source = 'inventory') as i, count_if(source = 'owners') as o, count_if(source = 'alerts') as a
  from host_facts where source in ('inventory', 'owners', 'alerts') group by host
)
select host, cast((i > 0)::int + (o > 0)::int + (a > 0)::int as integer) as arity,
  cast(greatest(i, 1) * greatest(o, 1) * greatest(a, 1) as bigint) as rows
from c
