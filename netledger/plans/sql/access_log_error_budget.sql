with
-- include: log_ranges
, t as (select count(*) as total, count_if(reject_reason is null) as parsed from parsed_log)
select cast(total as bigint) as total, cast(parsed as bigint) as parsed, cast(total - parsed as bigint) as rejected,
  case when total = parsed then 'ok' when total * 0.9 <= parsed then 'warn' else 'fail' end as status
from t
