WITH p AS (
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
), batch AS (
  SELECT user_id, valid, CASE WHEN valid THEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990) END AS score
  FROM checked WHERE batch_id = (SELECT max(batch_id) FROM score_requests)
), problems AS (
  SELECT user_id FROM batch WHERE NOT valid OR score < -2147483648
  UNION ALL SELECT user_id FROM batch GROUP BY user_id HAVING count(*) > 1
  UNION ALL SELECT user_id FROM batch WHERE user_id IN (SELECT user_id FROM customers)
)
SELECT user_id, income, loan_amt, credit_score, grade, created_at FROM customers
UNION ALL
SELECT user_id, NULL::INTEGER, NULL::INTEGER, score::INTEGER,
       CASE WHEN score >= 800 THEN 'A' WHEN score >= 600 THEN 'B' ELSE 'C' END, TIMESTAMPTZ '2026-05-05 00:00:00+00'
FROM batch WHERE (SELECT count(*) FROM problems) = 0
