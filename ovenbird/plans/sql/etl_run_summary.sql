SELECT ds,
       count(DISTINCT file_name) AS files,
       count(DISTINCT CASE WHEN timezone('UTC', arrived_at)::DATE - ds > 1 THEN file_name END) AS late_files,
       count(*) AS rows_read,
       count(*) FILTER (WHERE temperature < 100 AND NOT isnan(temperature)) AS rows_normal,
       count(*) FILTER (WHERE temperature >= 100 AND NOT isnan(temperature)) AS rows_anomaly,
       count(*) FILTER (WHERE temperature IS NULL OR isnan(temperature)) AS rows_missing,
       count(*) FILTER (WHERE temperature < 100 AND NOT isnan(temperature) AND ((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END) IS NULL OR length(sensor_id) > 50)) AS rows_unloadable
FROM raw_readings
GROUP BY ds
