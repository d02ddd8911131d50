with
-- include: log_ranges
, matched_lines as (
  select count(*) as n from valid_log l
  where exists (select 1 from valid_ranges r where l.ip between r.range_begin and r.range_end)
),
counts as (
  select 'log' as "group", 'total' as name, count(*) as value from parsed_log
  union all select 'log', 'no address', count_if(reject_reason = 'no address') from parsed_log
  union all select 'log', 'bad address', count_if(reject_reason = 'bad address') from parsed_log
  union all select 'log', 'valid', count_if(reject_reason is null) from parsed_log
  union all select 'log', 'matched', n from matched_lines
  union all select 'log', 'unmatched', (select count(*) from valid_log) - n from matched_lines
  union all select 'ranges', 'total', count(*) from decoded
  union all select 'ranges', 'point key', count_if(kind = 'point') from decoded
  union all select 'ranges', 'invalid key', count_if(kind not in ('range', 'point')) from decoded
  union all select 'ranges', 'valid', count_if(kind = 'range') from decoded
  union all select 'ranges', 'swapped', count_if(kind = 'range' and swapped) from decoded
)
select "group", name, cast(value as bigint) as value from counts
