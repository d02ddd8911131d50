with
-- include: log_ranges
, h as (select name, date_trunc('hour', request_time) as hour, count(distinct (file_name, "offset")) as requests
        from attributed where request_time is not null group by 1, 2),
s as (select *, coalesce(sum(requests) over (partition by name order by hour
        range between interval 24 hours preceding and interval 1 hour preceding), 0) / 24 as usual from h)
select name, hour, requests, usual from s
where requests >= 10 and requests > 2 * usual
  and hour >= (select date_trunc('hour', min(request_time)) from distinct_fields) + interval 24 hours
