SELECT DISTINCT ON (file_name, record_no)
       file_name, record_no, sensor_id, temperature, temperature::FLOAT AS stored_c
FROM raw_readings
WHERE temperature < 100 AND NOT isnan(temperature) AND temperature::FLOAT >= 100
