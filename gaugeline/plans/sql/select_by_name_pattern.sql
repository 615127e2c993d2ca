SELECT machine_id, pressure, COLUMNS('^v.*') FROM telemetry
