SELECT id, sensor_id, timestamp, temperature_c, temperature_f, created_at FROM sensor_readings
