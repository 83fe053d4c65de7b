SELECT sensor_id, reading_time, temperature, file_name, record_no, ds
FROM (
  SELECT sensor_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS reading_time, temperature, file_name, record_no, ds
  FROM raw_readings
  WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)
WHERE reading_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id
                           ORDER BY reading_time DESC, file_name DESC, record_no DESC) = 1
