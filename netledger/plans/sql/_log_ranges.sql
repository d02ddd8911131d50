-- Parsed access-log rows and decoded range records, shared by the attribution queries.
parsed_log as (
  select file_name, "offset", line, ingested_at, sp, ip,
         case when ip is not null then substr(line, sp + 1) end as payload,
         case when ip is not null then null
              when sp between 8 and 16 then 'bad address'
              else 'no address' end as reject_reason
  from (
    select *,
      case
        when regexp_matches(line, '^(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2}) ')
          then try_cast(split_part(pre, '.', 1) as bigint) * 16777216 + try_cast(split_part(pre, '.', 2) as bigint) * 65536
             + try_cast(split_part(pre, '.', 3) as bigint) * 256 + try_cast(split_part(pre, '.', 4) as bigint)
        when regexp_matches(line, '^[0-9A-Fa-f]{7,8} ') then try_cast('0x' || pre as bigint)
      end as ip
    from (select *, strpos(line, ' ') as sp, split_part(line, ' ', 1) as pre from access_log) t0
  ) t1
),
valid_log as (
  select file_name, "offset", line, ingested_at, ip, payload from parsed_log where reject_reason is null
),
decoded as (
  select range_key, name, source, listed_at,
    case when x is not null then 'range'
         when regexp_matches(range_key, '^[0-9A-Fa-f]{8};$') then 'point'
         when regexp_matches(range_key, '^[0-9A-Fa-f]{8}:[0-9A-Fa-f]{8}:[0-9A-Fa-f]{8}:[0-9A-Fa-f]{8}$') then 'fragment'
         else 'invalid' end as kind,
    least(x, y) as range_begin, greatest(x, y) as range_end,
    case when x is not null then x > y end as swapped
  from (
    select *,
      case when regexp_matches(range_key, '^[0-9A-Fa-f]{8}:[0-9A-Fa-f]{8}$') then try_cast('0x' || split_part(range_key, ':', 1) as bigint)
           when regexp_matches(range_key, '^(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2}):(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})$') then
             try_cast(split_part(split_part(range_key, ':', 1), '.', 1) as bigint) * 16777216
             + try_cast(split_part(split_part(range_key, ':', 1), '.', 2) as bigint) * 65536
             + try_cast(split_part(split_part(range_key, ':', 1), '.', 3) as bigint) * 256
             + try_cast(split_part(split_part(range_key, ':', 1), '.', 4) as bigint) end as x,
      case when regexp_matches(range_key, '^[0-9A-Fa-f]{8}:[0-9A-Fa-f]{8}$') then try_cast('0x' || split_part(range_key, ':', 2) as bigint)
           when regexp_matches(range_key, '^(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2}):(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})\.(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})$') then
             try_cast(split_part(split_part(range_key, ':', 2), '.', 1) as bigint) * 16777216
             + try_cast(split_part(split_part(range_key, ':', 2), '.', 2) as bigint) * 65536
             + try_cast(split_part(split_part(range_key, ':', 2), '.', 3) as bigint) * 256
             + try_cast(split_part(split_part(range_key, ':', 2), '.', 4) as bigint) end as y
    from networks
  ) r0
),
valid_ranges as (
  select range_begin, range_end, name, source, listed_at, swapped from decoded where kind = 'range'
),
distinct_valid as (
  select distinct on (file_name, "offset") file_name, "offset", ip, payload, ingested_at from valid_log
),
distinct_fields as (
  select *,
    case when regexp_matches(rt_text, '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000$')
         then try_strptime(substr(rt_text, 1, 20), '%d/%b/%Y:%H:%M:%S') end as request_time,
    case when regexp_matches(payload, '" [0-9]{3} ') then regexp_extract(payload, '" ([0-9]{3}) ', 1) end as status,
    case when regexp_matches(payload, '" [0-9]{3} ') and regexp_matches(regexp_extract(payload, '" [0-9]{3} ([^ ]*)', 1), '^[0-9]+$')
         then try_cast(regexp_extract(payload, '" [0-9]{3} ([^ ]*)', 1) as bigint) end as bytes
  from (select *, regexp_extract(payload, '^[^\[]*\[([^\]]*)\]', 1) as rt_text from distinct_valid) f0
),
attributed as (
  select l.*, r.range_begin, r.range_end, r.name
  from distinct_fields l join valid_ranges r on l.ip between r.range_begin and r.range_end
)
