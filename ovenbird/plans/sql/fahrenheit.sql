SELECT file_name, record_no, sensor_id, temperature,
       temperature * 1.8::DOUBLE + 32 AS temperature_f
FROM raw_readings
