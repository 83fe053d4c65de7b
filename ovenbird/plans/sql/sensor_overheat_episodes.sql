WITH r AS (
  SELECT DISTINCT file_name, record_no, sensor_id, temperature,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS t
  FROM raw_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
), o AS (
  SELECT *, lag(temperature) OVER w >= 100 AS was_hot, lead(t) OVER w AS next_t
  FROM r WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY t, file_name, record_no)
), e AS (
  SELECT *, count(*) FILTER (WHERE was_hot IS DISTINCT FROM true)
              OVER (PARTITION BY sensor_id ORDER BY t, file_name, record_no) AS episode_no
  FROM o WHERE temperature >= 100
)
SELECT sensor_id, episode_no, min(t) AS started_at, max(t) AS last_hot_at, count(*) AS readings,
       max(temperature) AS peak_c, arg_max(struct_pack(n := next_t), (t, file_name, record_no)).n AS recovered_at
FROM e GROUP BY sensor_id, episode_no
