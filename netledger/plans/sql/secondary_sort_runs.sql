with
-- include: kv
, runs as (
  select regexp_extract(key, '^(.*) [^ ]*$', 1) as "primary",
    case when regexp_matches(regexp_extract(key, ' ([^ ]*)$', 1), '^[+-]?[0-9]+$')
         then try_cast(regexp_extract(key, ' ([^ ]*)$', 1) as bigint) end as item,
    value, regexp_extract(value, '\s+(-?[0-9]+)', 1) as num
  from records where dataset = 'runs' and strpos(key, ' ') > 0
),
g as (
  select "primary", min(item) as first_item, list(item order by item, value) as items,
    string_agg(num, ', ' order by item, value) filter (where num <> '') as nums,
    string_agg(value, ', ' order by item, value) as vals
  from runs where item is not null group by "primary", item // 5
)
select "primary", first_item, items, case when nums is not null then nums || ': ' || vals else vals end as summary from g
