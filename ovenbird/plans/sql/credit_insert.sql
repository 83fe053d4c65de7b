WITH RECURSIVE p AS (
  SELECT request_id, batch_id, received_at, body,
         coalesce(json_valid(body), false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS obj
  FROM score_requests
), f AS (
  SELECT request_id, batch_id, received_at, body, obj,
         CASE WHEN obj AND json_type(CASE WHEN obj THEN body END, '$.user_id') = 'VARCHAR'
              THEN (CASE WHEN obj THEN body END)->>'$.user_id' END AS user_id,
         CASE WHEN obj AND json_type(CASE WHEN obj THEN body END, '$.income') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
               AND regexp_full_match((CASE WHEN obj THEN body END)->>'$.income', '-?\d+(\.0+)?')
              THEN TRY_CAST(regexp_extract((CASE WHEN obj THEN body END)->>'$.income', '^(-?\d+)', 1) AS BIGINT) END AS income,
         CASE WHEN obj AND json_type(CASE WHEN obj THEN body END, '$.loan_amt') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
               AND regexp_full_match((CASE WHEN obj THEN body END)->>'$.loan_amt', '-?\d+(\.0+)?')
              THEN TRY_CAST(regexp_extract((CASE WHEN obj THEN body END)->>'$.loan_amt', '^(-?\d+)', 1) AS BIGINT) END AS loan_amt
  FROM p
), v AS (
  SELECT *,
         CASE WHEN NOT obj THEN ['body']
              ELSE list_filter([CASE WHEN user_id IS NULL THEN 'user_id' END,
                                CASE WHEN income IS NULL THEN 'income' END,
                                CASE WHEN loan_amt IS NULL THEN 'loan_amt' END], lambda x: x IS NOT NULL)
         END AS errors
  FROM f
), checked AS (
  SELECT *, len(errors) = 0 AS valid,
         bool_and(len(errors) = 0) OVER (PARTITION BY batch_id) AS batch_valid
  FROM v
), batches AS (
  SELECT batch_id,
         row_number() OVER (ORDER BY batch_id) AS k,
         bool_and(valid) AND count(*) = count(DISTINCT user_id) AS eligible,
         list(user_id) AS users
  FROM checked
  GROUP BY batch_id
), clashing AS (
  SELECT DISTINCT k.batch_id FROM checked k JOIN customers c ON c.user_id = k.user_id
), ordered AS (
  SELECT b.k, b.batch_id, b.users,
         b.eligible AND b.batch_id NOT IN (SELECT batch_id FROM clashing) AS candidate
  FROM batches b
), walk(k, batch_id, accepted, inserted) AS (
  SELECT 0, NULL::BIGINT, false, []::VARCHAR[]
  UNION ALL
  SELECT o.k, o.batch_id,
         o.candidate AND NOT list_has_any(w.inserted, o.users),
         CASE WHEN o.candidate AND NOT list_has_any(w.inserted, o.users)
              THEN list_concat(w.inserted, o.users) ELSE w.inserted END
  FROM walk w JOIN ordered o ON o.k = w.k + 1
)
SELECT user_id, income, loan_amt, credit_score, grade, created_at FROM customers
UNION ALL
SELECT user_id, NULL::INTEGER AS income, NULL::INTEGER AS loan_amt, least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER AS credit_score,
       CASE WHEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER >= 800 THEN 'A' WHEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER >= 600 THEN 'B' ELSE 'C' END AS grade,
       TIMESTAMPTZ '2026-05-05 00:00:00+00' AS created_at
FROM checked
WHERE batch_id IN (SELECT batch_id FROM walk WHERE accepted)
