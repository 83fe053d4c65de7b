SELECT sensor_id, timestamp, temperature, status, ds FROM raw_readings
