SELECT file_name,
       strptime(regexp_extract(file_name, 'sensor_data_(\d{8})', 1), '%Y%m%d')::DATE AS run_date,
       regexp_extract(file_name, 'sensor_data_(\d{8})', 1) AS ds_nodash,
       strftime(strptime(regexp_extract(file_name, 'sensor_data_(\d{8})', 1), '%Y%m%d'), '%Y-%m-%d') AS ds_dashed,
       count(*) AS rows
FROM raw_readings
GROUP BY file_name
