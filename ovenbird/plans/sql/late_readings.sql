SELECT file_name, record_no, ds, sensor_id, reading_time, late_days::INTEGER AS late_days
FROM (
  SELECT DISTINCT ON (file_name, record_no)
         file_name, record_no, ds, sensor_id,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS reading_time
  FROM raw_readings
) r, LATERAL (SELECT (r.ds + 1) - r.reading_time::DATE AS late_days)
WHERE reading_time IS NOT NULL AND late_days >= 1
