with t as (
  select regexp_extract(path, '^jobs/([^/]+)/', 1) as dataset,
    regexp_matches(path, '^jobs/[^/]+/part-[0-9]+$') as committed,
    strpos(line, chr(9)) = 0 as no_tab,
    regexp_matches(case when strpos(line, chr(9)) > 0 then substr(line, 1, strpos(line, chr(9)) - 1) else line end,
                   '^[+-]?[0-9]+$')
      and try_cast(try_cast(case when strpos(line, chr(9)) > 0 then substr(line, 1, strpos(line, chr(9)) - 1)
                                 else line end as hugeint) as bigint) is not null as numeric
  from kv_lines
),
c as (
  select dataset, count(*) as lines, count_if(committed) as committed, count_if(not committed) as other,
    count_if(committed and no_tab) as no_tab, count_if(committed and numeric) as num,
    count_if(committed and not numeric) as txt
  from t group by dataset
)
select dataset, 'lines' as name, cast(lines as bigint) as value from c
union all select dataset, 'committed', committed from c
union all select dataset, 'other files', other from c
union all select dataset, 'no tab', no_tab from c
union all select dataset, 'numeric key', num from c
union all select dataset, 'text key', txt from c
