SELECT file_name, record_no, ds, arrived_at, sensor_id, timestamp, temperature, status
FROM raw_readings
WHERE temperature < 100 AND NOT isnan(temperature)
