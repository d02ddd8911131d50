with
-- include: log_ranges
, per_name as (
  select distinct on (name, file_name, "offset") name, file_name, "offset", cast(request_time as date) as day
  from attributed where request_time is not null and name is not null
),
counts as (select day, name, count(*) as requests from per_name group by day, name),
ranked as (select *, row_number() over (partition by day order by requests desc, name asc) as rank from counts)
select day, cast(rank as integer) as rank, name, cast(requests as bigint) as requests from ranked where rank <= 10
