with
-- include: log_ranges
, lines as (select distinct on (file_name, "offset") file_name, "offset", ip from valid_log),
cand as (
  select l.file_name, l."offset", l.ip, r.range_begin, r.range_end, r.name,
    row_number() over (partition by l.file_name, l."offset"
      order by r.range_end - r.range_begin, r.range_begin, r.name asc nulls last, r.source, r.listed_at) as rn
  from lines l left join valid_ranges r on l.ip between r.range_begin and r.range_end
)
select file_name, "offset", ip, range_begin, range_end, name from cand where rn = 1
