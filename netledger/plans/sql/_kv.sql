-- Committed job-output records split at the first TAB.
records as (
  select regexp_extract(path, '^jobs/([^/]+)/part-[0-9]+$', 1) as dataset, path, "offset",
    case when strpos(line, chr(9)) > 0 then substr(line, 1, strpos(line, chr(9)) - 1) else line end as key,
    case when strpos(line, chr(9)) > 0 then substr(line, strpos(line, chr(9)) + 1) else '' end as value
  from kv_lines where regexp_matches(path, '^jobs/[^/]+/part-[0-9]+$')
),
samples as (
  select cast(key as bigint) as key, cast(value as bigint) as value from records where dataset = 'samples'
),
numbers as (
  select key as key_text, value, path, "offset",
    case when regexp_matches(key, '^[+-]?[0-9]+$') then try_cast(try_cast(key as hugeint) as bigint) end as key_value
  from records where dataset = 'numbers'
),
buckets as (
  select min(key) as first_key, cast(sum(cast(value as hugeint)) // count(*) as bigint) as avg,
    cast(count(*) as bigint) as count, min(value) as min, max(value) as max,
    cast(cast(max(value) as hugeint) - min(value) as bigint) as spread
  from samples group by key // 10
)
