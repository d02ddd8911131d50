with
-- include: log_ranges
, g as (select ip, count(*) as n from valid_log group by ip)
select cast(count(*) as bigint) as keys, cast(coalesce(sum(n), 0) as bigint) as values,
  cast(coalesce(max(n), 0) as bigint) as max_values
from g
