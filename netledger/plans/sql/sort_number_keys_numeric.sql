with
-- include: kv
select cast(row_number() over (order by key_value, value, path, "offset") as bigint) as pos, key_value as key, value,
  path, "offset"
from numbers where key_value is not null
