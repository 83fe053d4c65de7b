WITH u AS (
  SELECT DISTINCT ON (batch_id, reply_no) * FROM score_replies
  WHERE user_id IN (SELECT user_id FROM customers) AND grade IS NOT NULL
    AND credit_score BETWEEN -2147483648 AND 2147483647
), a AS (
  SELECT user_id, NULL::TIMESTAMPTZ AS received_at, NULL AS batch_id, NULL AS reply_no, credit_score, grade, true AS stored FROM customers
  UNION ALL SELECT user_id, received_at, batch_id, reply_no, credit_score::INTEGER, grade, false FROM u
), c AS (
  SELECT *, stored OR credit_score IS DISTINCT FROM lag(credit_score) OVER w OR grade IS DISTINCT FROM lag(grade) OVER w AS changed
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY received_at NULLS FIRST, batch_id, reply_no)
)
SELECT user_id, row_number() OVER w::INTEGER AS version, credit_score::INTEGER AS credit_score, grade,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM c WHERE changed
WINDOW w AS (PARTITION BY user_id ORDER BY received_at NULLS FIRST, batch_id, reply_no)
