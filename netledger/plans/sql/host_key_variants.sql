with n as (
  select *, regexp_replace(lower(trim(host, ' ' || chr(9))), '\.$', '') as normalized_host from host_facts
),
g as (
  select normalized_host, list_sort(list_distinct(list(host))) as variants, count(*) as rows,
    list_sort(list_distinct(list(source))) as sources
  from n group by normalized_host
)
select normalized_host, variants, cast(rows as bigint) as rows, sources from g where len(variants) >= 2
