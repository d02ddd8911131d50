with
-- include: kv
select cast(row_number() over (order by first_key) as bigint) as pos, * from buckets
