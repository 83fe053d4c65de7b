SELECT id, sensor_id, timestamp, temperature_c, temperature_f, created_at
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp, temperature_c, temperature_f
                           ORDER BY id) = 1
