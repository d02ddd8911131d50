with
-- include: log_ranges
select l.ip, concat_ws('.', (l.ip >> 24) & 255, (l.ip >> 16) & 255, (l.ip >> 8) & 255, l.ip & 255) as ip_text,
  cast(count(*) as bigint) as lines, min(l.ingested_at) as first_ingested_at, max(l.ingested_at) as last_ingested_at
from distinct_valid l
where not exists (select 1 from valid_ranges r where l.ip between r.range_begin and r.range_end)
group by l.ip
