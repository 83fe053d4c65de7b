WITH u AS (
  SELECT DISTINCT ON (batch_id, reply_no) *
  FROM score_replies
  WHERE batch_id = (SELECT max(batch_id) FROM score_replies)
    AND user_id IS NOT NULL AND credit_score IS NOT NULL AND grade IS NOT NULL
), w AS (
  SELECT user_id, credit_score, grade FROM u
  WHERE NOT EXISTS (SELECT 1 FROM u x WHERE x.credit_score NOT BETWEEN -2147483648 AND 2147483647 AND x.user_id IN (SELECT user_id FROM customers))
    AND credit_score BETWEEN -2147483648 AND 2147483647
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reply_no DESC) = 1
)
SELECT c.user_id, c.income, c.loan_amt,
       CASE WHEN w.user_id IS NOT NULL THEN w.credit_score::INTEGER ELSE c.credit_score END AS credit_score,
       CASE WHEN w.user_id IS NOT NULL THEN w.grade ELSE c.grade END AS grade,
       c.created_at
FROM customers c LEFT JOIN w ON c.user_id = w.user_id
