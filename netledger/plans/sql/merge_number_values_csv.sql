with
-- include: kv
select key_value as key,
  string_agg('"' || replace(value, '"', '""') || '"', ',' order by value) as values_csv,
  cast(count(*) as bigint) as value_count
from numbers where key_value is not null group by key_value
