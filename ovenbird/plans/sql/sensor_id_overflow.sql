SELECT sensor_id, length(sensor_id)::INTEGER AS length, count(*) AS records
FROM raw_readings
WHERE length(sensor_id) > 50
GROUP BY sensor_id
