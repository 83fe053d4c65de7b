SELECT file_name, record_no, ds, sensor_id, timestamp, temperature, reason
FROM (
  SELECT *,
         CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'missing_temperature'
              WHEN temperature >= 100 THEN 'anomaly'
              WHEN (CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_time'
              WHEN length(sensor_id) > 50 THEN 'long_sensor_id'
         END AS reason
  FROM raw_readings
)
WHERE reason IS NOT NULL
