WITH s AS (
  SELECT regexp_replace(line, '\r$', '') AS l FROM staged_lines WHERE line_no > 1
), f AS (
  SELECT regexp_extract(l, '^("(?:[^"]|"")*"|[^,"]*),([^,]*),([^,]*),([^,]*),([^,]*)$', ['id', 't', 'c', 'status', 'f']) AS x
  FROM s WHERE regexp_full_match(l, '("([^"]|"")*"|[^,"]*),[^,]*,[^,]*,[^,]*,[^,]*')
), r AS (
  SELECT nullif(CASE WHEN x.id LIKE '"%' THEN replace(substr(x.id, 2, length(x.id) - 2), '""', '"') ELSE x.id END, '') AS sensor_id,
         x.t AS t, TRY_CAST(x.c AS DOUBLE) AS c, TRY_CAST(x.f AS DOUBLE) AS f
  FROM f WHERE TRY_CAST(x.c AS DOUBLE) IS NOT NULL AND TRY_CAST(x.f AS DOUBLE) IS NOT NULL
  UNION ALL
  SELECT sensor_id, timestamp, temperature, temperature * 1.8::DOUBLE + 32 FROM raw_readings WHERE temperature < 100 AND NOT isnan(temperature)
), a AS (
  SELECT id, sensor_id, timestamp, temperature_c, temperature_f, created_at FROM sensor_readings
  UNION ALL
  SELECT NULL, sensor_id, try_strptime(t, '%Y-%m-%d %H:%M:%S'), c::FLOAT, f::FLOAT, NULL FROM r
  WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND (sensor_id IS NULL OR length(sensor_id) <= 50)
), g AS (
  SELECT sensor_id, timestamp, temperature_c, temperature_f, min(id) AS id, arg_min(struct_pack(t := created_at), id).t AS created_at FROM a GROUP BY ALL
)
SELECT coalesce(id, (SELECT max(id) FROM sensor_readings)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY sensor_id NULLS FIRST, timestamp NULLS FIRST, temperature_c NULLS FIRST, temperature_f NULLS FIRST)) AS id,
       sensor_id, timestamp, temperature_c, temperature_f,
       CASE WHEN id IS NULL THEN TIMESTAMPTZ '2026-05-05 00:00:00+00' ELSE created_at END AS created_at
FROM g
