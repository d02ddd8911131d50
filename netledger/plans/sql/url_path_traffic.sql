with
-- include: log_ranges
, t as (select *, string_split(regexp_extract(payload, '^[^"]*"([^"]*)"', 1), ' ') as parts from distinct_fields where status is not null)
select split_part(parts[2], '?', 1) as path, cast(count(*) as bigint) as requests, cast(count(distinct ip) as bigint) as clients,
  cast(count_if(status between '400' and '499') as bigint) as client_errors,
  cast(count_if(status between '500' and '599') as bigint) as server_errors, cast(coalesce(sum(bytes), 0) as bigint) as bytes
from t where len(parts) = 3 and parts[1] <> '' and parts[2] <> '' and parts[3] <> '' group by 1
