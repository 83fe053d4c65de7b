SELECT sensor_id, status, count(*) AS records
FROM (SELECT DISTINCT ON (file_name, record_no) sensor_id, status FROM raw_readings)
GROUP BY sensor_id, status
