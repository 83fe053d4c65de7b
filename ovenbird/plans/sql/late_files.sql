SELECT file_name, ds, min(arrived_at) AS arrived_at,
       (timezone('UTC', min(arrived_at))::DATE - ds)::INTEGER AS days_after_run_date,
       count(*) AS rows
FROM raw_readings
GROUP BY file_name, ds
HAVING timezone('UTC', min(arrived_at))::DATE - ds > 1
