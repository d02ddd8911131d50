with
-- include: log_ranges
select file_name, "offset", ip, cast(least(9, (ip - 1) // 429496729) as integer) as shard from valid_log
