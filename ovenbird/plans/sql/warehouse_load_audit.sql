WITH f AS (
  SELECT *, min(created_at) OVER (PARTITION BY sensor_id, timestamp, temperature_c, temperature_f)
            AS first_loaded
  FROM sensor_readings
)
SELECT created_at, count(*) AS rows, min(id) AS min_id, max(id) AS max_id,
       min(timestamp) AS first_reading, max(timestamp) AS last_reading,
       count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (WHERE created_at > first_loaded) AS repeated_rows
FROM f
GROUP BY created_at
