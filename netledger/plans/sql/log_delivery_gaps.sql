with l as (select distinct file_name, "offset", "offset" + strlen(line) + 1 as e from access_log),
g as (select *, coalesce(max(e) over (partition by file_name order by "offset" rows between unbounded preceding and 1 preceding), 0) as f from l)
select file_name, cast(count(*) as bigint) as lines, cast(max(e) as bigint) as file_bytes,
  cast(sum(greatest("offset" - f, 0)) as bigint) as missing_bytes, cast(count_if("offset" > f) as bigint) as gaps,
  cast(min(case when "offset" > f then f end) as bigint) as first_gap
from g group by file_name
