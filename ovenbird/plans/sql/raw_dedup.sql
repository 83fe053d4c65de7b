SELECT DISTINCT ON (file_name, record_no)
       file_name, record_no, ds, arrived_at, sensor_id, timestamp, temperature, status
FROM raw_readings
