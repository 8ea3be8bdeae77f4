SELECT ts, building_id, meter_type, kwh
FROM {{meter_file_cells}}
