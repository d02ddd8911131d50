-- Each distinct line with its request time, read from the whole line.
line_times as (
  select file_name, "offset", line, ingested_at,
    case when regexp_matches(rt_text, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000$')
         then try_strptime(substr(rt_text, 1, 20), '%d/%b/%Y:%H:%M:%S') end as rt
  from (select distinct on (file_name, "offset") *, regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) as rt_text from access_log)
)
