SELECT file_name, record_no, ds, arrived_at, sensor_id, timestamp, temperature, status
FROM raw_readings
WHERE ds = (SELECT max(ds) FROM raw_readings) - 7
