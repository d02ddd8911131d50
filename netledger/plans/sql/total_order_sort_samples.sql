with
-- include: kv
select cast(row_number() over (order by key, value) as bigint) as pos, key, value from samples
