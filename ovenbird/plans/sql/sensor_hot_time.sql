WITH r AS (
  SELECT DISTINCT file_name, record_no, sensor_id, temperature,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
  FROM raw_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
), h AS (
  SELECT sensor_id, t::DATE AS reading_date, temperature,
         coalesce(epoch(lead(t) OVER (PARTITION BY sensor_id, t::DATE ORDER BY t, file_name, record_no) - t), 0)::BIGINT AS held
  FROM r WHERE t IS NOT NULL
)
SELECT sensor_id, reading_date, count(*) AS readings, sum(held)::BIGINT AS observed_seconds,
       sum(CASE WHEN temperature >= 100 THEN held ELSE 0 END)::BIGINT AS hot_seconds,
       CASE WHEN sum(held) > 0 THEN sum(temperature * held) FILTER (WHERE held > 0) / sum(held) END AS avg_c
FROM h GROUP BY ALL
