select fact_id, source, host, value, recorded_at from host_facts
