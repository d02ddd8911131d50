with
-- include: log_ranges
, c as (select ip, count(*) as lines from distinct_valid group by ip),
r as (select *, row_number() over (order by lines desc, ip asc) as rank from c)
select cast(rank as integer) as rank, ip,
  concat_ws('.', (ip >> 24) & 255, (ip >> 16) & 255, (ip >> 8) & 255, ip & 255) as ip_text, cast(lines as bigint) as lines
from r where rank <= 20
