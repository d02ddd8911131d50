with
-- include: line_times
, l as (select split_part(file_name, '/', 2) as server, epoch_us(timezone('UTC', ingested_at)) - epoch_us(rt) as lag
      from line_times where rt is not null)
select server,
  case when lag < 0 then 'early' when lag < 60000000 then 'under 1m' when lag < 3600000000 then '1m to 1h'
       when lag < 21600000000 then '1h to 6h' else '6h or more' end as lag_bucket,
  cast(count(*) as bigint) as lines, cast(floor(max(lag) / 1000000) as bigint) as max_lag_seconds
from l group by 1, 2
