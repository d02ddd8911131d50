with
-- include: kv
, g as (select key_value, count(*) as n from numbers where key_value is not null group by key_value)
select cast(count(*) as bigint) as keys, cast(coalesce(sum(n), 0) as bigint) as values,
  cast(coalesce(max(n), 0) as bigint) as max_values
from g
