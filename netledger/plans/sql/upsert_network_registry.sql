with
-- include: log_ranges
, ranked as (
  select *, row_number() over (partition by range_begin, range_end
      order by listed_at desc,
        case source when 'registry-east' then 0 when 'registry-west' then 1 when 'manual' then 2 else -1 end desc,
        name asc nulls last) as rn,
    count(*) over (partition by range_begin, range_end) as listings
  from valid_ranges
)
select range_begin, range_end, name, source, listed_at, cast(listings as bigint) as listings from ranked where rn = 1
