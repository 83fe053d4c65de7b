WITH r AS (
  SELECT DISTINCT ON (file_name, record_no)
         sensor_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS reading_time, temperature
  FROM raw_readings
  WHERE temperature < 100 AND NOT isnan(temperature)
)
SELECT sensor_id, reading_time::DATE AS reading_date, count(*) AS readings,
       min(temperature) AS min_c, max(temperature) AS max_c, avg(temperature) AS avg_c,
       avg(temperature * 1.8::DOUBLE + 32) AS avg_f
FROM r
WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL
GROUP BY sensor_id, reading_time::DATE
