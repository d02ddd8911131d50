with
-- include: kv
select * from buckets
