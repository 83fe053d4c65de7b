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
), r AS (
  SELECT DISTINCT ON (batch_id, reply_no) * FROM score_replies
  WHERE user_id IS NOT NULL AND grade IS NOT NULL AND credit_score IS NOT NULL
)
SELECT v.request_id, v.user_id, v.received_at, r.received_at AS answered_at,
       floor((epoch_us(r.received_at) - epoch_us(v.received_at)) / 1000000)::BIGINT AS wait_seconds, r.credit_score, r.grade
FROM v LEFT JOIN r ON r.user_id = v.user_id AND r.received_at >= v.received_at
WHERE len(v.errors) = 0
QUALIFY row_number() OVER (PARTITION BY v.request_id ORDER BY r.received_at, r.batch_id, r.reply_no) = 1
