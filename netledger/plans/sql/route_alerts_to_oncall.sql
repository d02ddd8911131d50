with f as (
  select distinct on (fact_id) *, regexp_replace(lower(trim(host, ' ' || chr(9))), '\.$', '') as normalized_host,
    nullif(regexp_extract(value, '(?:^|[ \t])sev=([^ \t]*)', 1), '') as severity,
    nullif(regexp_extract(value, '(?:^|[ \t])check=([^ \t]*)', 1), '') as check_name,
    nullif(regexp_extract(value, '(?:^|[ \t])team=([^ \t]*)', 1), '') as team,
    nullif(regexp_extract(value, '(?:^|[ \t])oncall=([^ \t]*)', 1), '') as oncall
  from host_facts
)
select a.fact_id, a.normalized_host, a.recorded_at, a.severity, a.check_name, o.team, o.oncall
from f a left join f o on o.source = 'owners' and o.team is not null and o.normalized_host = a.normalized_host and o.recorded_at <= a.recorded_at
where a.source = 'alerts'
qualify row_number() over (partition by a.fact_id order by o.recorded_at desc nulls last, o.fact_id desc) = 1
