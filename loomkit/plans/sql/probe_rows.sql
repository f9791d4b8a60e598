SELECT probe_id, system_info FROM system_probes
