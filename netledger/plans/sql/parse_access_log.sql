with
-- include: log_ranges
select file_name, "offset", ip, payload, reject_reason from parsed_log
