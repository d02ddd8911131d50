with
ranked as (
  select *, case source when 'inventory' then 1 when 'owners' then 2 when 'alerts' then 3 end as rk
  from host_facts where source in ('inventory', 'owners', 'alerts')
),
top as (select host, max(rk) as rk from ranked group by host)
select r.host, r.source, r.fact_id, r.value, r.recorded_at from ranked r join top t on r.host = t.host and r.rk = t.rk
