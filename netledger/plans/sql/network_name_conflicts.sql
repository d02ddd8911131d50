with
-- include: log_ranges
, normed as (select range_begin, range_end, lower(trim(name, ' ' || chr(9))) as n from valid_ranges),
names as (
  select range_begin, range_end, list_sort(list_distinct(list(n) filter (where n is not null and n <> ''))) as names,
    count(*) as listings
  from normed group by range_begin, range_end
)
select range_begin, range_end, names, cast(listings as bigint) as listings from names where len(names) >= 2
