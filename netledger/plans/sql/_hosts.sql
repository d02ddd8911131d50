-- The three host inputs in join order.
inv as (select host, fact_id, value from host_facts where source = 'inventory'),
own as (select host, fact_id, value from host_facts where source = 'owners'),
alr as (select host, fact_id, value from host_facts where source = 'alerts')
