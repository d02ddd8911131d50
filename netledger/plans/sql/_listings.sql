-- The one listing that counts for each range and time.
listings as (
  select range_begin, range_end, listed_at, name, source from valid_ranges
  qualify row_number() over (partition by range_begin, range_end, listed_at
    order by case source when 'registry-east' then 0 when 'registry-west' then 1 when 'manual' then 2 else -1 end desc, name asc nulls last) = 1
)
