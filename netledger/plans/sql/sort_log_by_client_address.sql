with t as (
  select file_name, "offset",
    case when regexp_matches(split_part(line, ' ', 1),
      '^(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})$')
      then try_cast(split_part(split_part(line, ' ', 1), '.', 1) as bigint) * 16777216
         + try_cast(split_part(split_part(line, ' ', 1), '.', 2) as bigint) * 65536
         + try_cast(split_part(split_part(line, ' ', 1), '.', 3) as bigint) * 256
         + try_cast(split_part(split_part(line, ' ', 1), '.', 4) as bigint) end as ip
  from access_log
)
select cast(row_number() over (order by ip asc nulls first, file_name, "offset") as bigint) as pos, file_name, "offset", ip
from t
