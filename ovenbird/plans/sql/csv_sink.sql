SELECT sensor_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp, temperature, status,
       temperature * 1.8::DOUBLE + 32 AS temperature_f
FROM raw_readings
WHERE ds = (SELECT max(ds) FROM raw_readings) AND temperature < 100 AND NOT isnan(temperature) AND (CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL
