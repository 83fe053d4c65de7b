WITH r AS (
  SELECT DISTINCT ON (file_name, record_no) sensor_id, temperature
  FROM raw_readings
  WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE temperature >= 100) AS anomalies,
       count(*) FILTER (WHERE temperature >= 100) / count(*) AS anomaly_rate
FROM r
GROUP BY sensor_id
