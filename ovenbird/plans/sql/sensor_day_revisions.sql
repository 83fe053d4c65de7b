WITH r AS (
  SELECT DISTINCT file_name, record_no, sensor_id, temperature, (arrived_at AT TIME ZONE 'UTC')::DATE AS known_on,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
  FROM raw_readings WHERE sensor_id IS NOT NULL AND temperature < 100 AND NOT isnan(temperature)
), d AS (
  SELECT DISTINCT sensor_id, t::DATE AS reading_date, known_on FROM r WHERE t IS NOT NULL
)
SELECT d.sensor_id, d.reading_date, d.known_on,
       row_number() OVER (PARTITION BY d.sensor_id, d.reading_date ORDER BY d.known_on)::INTEGER AS revision,
       count(*) FILTER (WHERE r.known_on = d.known_on) AS added, count(*) AS readings,
       min(temperature) AS min_c, max(temperature) AS max_c, avg(temperature) AS avg_c
FROM d JOIN r ON r.sensor_id = d.sensor_id AND r.t::DATE = d.reading_date AND r.known_on <= d.known_on
GROUP BY d.sensor_id, d.reading_date, d.known_on
