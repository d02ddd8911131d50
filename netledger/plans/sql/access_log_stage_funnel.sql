with
-- include: log_ranges
, c as (
  select (select count(*) from parsed_log) as total,
         (select count(*) from valid_log) as valid,
         (select count(*) from valid_log l where exists (
            select 1 from valid_ranges r where l.ip between r.range_begin and r.range_end)) as matched,
         (select count(*) from valid_log l join valid_ranges r on l.ip between r.range_begin and r.range_end) as matches
)
select 1 as stage_no, 'read' as stage, cast(total as bigint) as rows_in, cast(total as bigint) as rows_out from c
union all select 2, 'parse', total, valid from c
union all select 3, 'attribute', valid, matched from c
union all select 4, 'report', matched, matches from c
