with
-- include: line_times
, m as (
  select file_name, "offset", line, coalesce(
      last_value(rt ignore nulls) over (partition by file_name order by "offset" rows unbounded preceding),
      first_value(rt ignore nulls) over (partition by file_name order by "offset" rows between unbounded preceding and unbounded following)
    ) as merge_time
  from line_times
)
select row_number() over (order by merge_time nulls last, file_name, "offset") as pos, file_name, "offset", merge_time, line from m
