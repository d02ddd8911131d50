with
-- include: kv
select key, value from records where dataset = 'numbers'
