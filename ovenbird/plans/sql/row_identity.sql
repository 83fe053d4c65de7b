SELECT (SELECT max(id) FROM sensor_readings)
         + row_number() OVER (ORDER BY ds, file_name, record_no) AS id,
       file_name, record_no, ds, TIMESTAMPTZ '2026-05-05 00:00:00+00' AS created_at
FROM raw_readings
WHERE temperature < 100 AND NOT isnan(temperature)
