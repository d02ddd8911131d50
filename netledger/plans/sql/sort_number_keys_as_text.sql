with
-- include: kv
select cast(row_number() over (order by key_text, value, path, "offset") as bigint) as pos, key_text as key, value,
  path, "offset"
from numbers
