with f as (
  select distinct on (fact_id) *, regexp_replace(lower(trim(host, ' ' || chr(9))), '\.$', '') as normalized_host,
    nullif(regexp_extract(value, '(?:^|[ \t])rack=([^ \t]*)', 1), '') as rack,
    nullif(regexp_extract(value, '(?:^|[ \t])os=([^ \t]*)', 1), '') as os,
    nullif(regexp_extract(value, '(?:^|[ \t])cpu=([^ \t]*)', 1), '') as cpu,
    nullif(regexp_extract(value, '(?:^|[ \t])mem=([^ \t]*)', 1), '') as mem,
    nullif(regexp_extract(value, '(?:^|[ \t])team=([^ \t]*)', 1), '') as team,
    nullif(regexp_extract(value, '(?:^|[ \t])oncall=([^ \t]*)', 1), '') as oncall
  from host_facts
)
select normalized_host,
  first(rack order by recorded_at desc, fact_id desc) filter (where source = 'inventory' and rack is not null) as rack,
  first(os order by recorded_at desc, fact_id desc) filter (where source = 'inventory' and os is not null) as os,
  first(cpu order by recorded_at desc, fact_id desc) filter (where source = 'inventory' and cpu is not null) as cpu,
  first(mem order by recorded_at desc, fact_id desc) filter (where source = 'inventory' and mem is not null) as mem,
  first(team order by recorded_at desc, fact_id desc) filter (where source = 'owners' and team is not null) as team,
  first(oncall order by recorded_at desc, fact_id desc) filter (where source = 'owners' and team is not null) as oncall,
  count(*) filter (where source = 'alerts') as alerts, max(recorded_at) filter (where source = 'alerts') as last_alert_at
from f group by normalized_host
