SELECT sensor_id, timestamp, temperature_c, temperature_f, count(*) AS copies,
       min(id) AS first_id, max(id) AS last_id,
       min(created_at) AS first_loaded, max(created_at) AS last_loaded
FROM sensor_readings
GROUP BY sensor_id, timestamp, temperature_c, temperature_f
HAVING count(*) > 1
