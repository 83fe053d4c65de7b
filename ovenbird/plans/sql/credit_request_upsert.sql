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
  SELECT *, bool_and(coalesce(len(errors) = 0 AND income BETWEEN -2147483648 AND 2147483647 AND loan_amt BETWEEN -2147483648 AND 2147483647, false)) OVER (PARTITION BY batch_id) AS batch_valid
  FROM v
), latest AS (
  SELECT user_id, income::INTEGER AS income, loan_amt::INTEGER AS loan_amt,
         least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER AS score
  FROM checked WHERE batch_valid
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, batch_id DESC, request_id DESC) = 1
)
SELECT coalesce(c.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NULL THEN c.income ELSE l.income END AS income,
       CASE WHEN l.user_id IS NULL THEN c.loan_amt ELSE l.loan_amt END AS loan_amt,
       CASE WHEN l.user_id IS NULL THEN c.credit_score ELSE l.score END AS credit_score,
       CASE WHEN l.user_id IS NULL THEN c.grade WHEN l.score >= 800 THEN 'A' WHEN l.score >= 600 THEN 'B' ELSE 'C' END AS grade,
       CASE WHEN c.user_id IS NULL THEN TIMESTAMPTZ '2026-05-05 00:00:00+00' ELSE c.created_at END AS created_at
FROM customers c FULL JOIN latest l ON c.user_id = l.user_id
