with
-- include: kv
select dataset, path, "offset", key, value from records where dataset in ('numbers', 'samples', 'runs')
