SELECT sensor_id, timestamp, temperature, status, ds
FROM raw_readings
WHERE ds = (SELECT max(ds) FROM raw_readings)
