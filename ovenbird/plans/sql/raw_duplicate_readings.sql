SELECT file_name, record_no, any_value(ds) AS ds, any_value(sensor_id) AS sensor_id,
       count(*) AS copies
FROM raw_readings
GROUP BY file_name, record_no
HAVING count(*) > 1
