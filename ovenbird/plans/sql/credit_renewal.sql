WITH t AS (SELECT max(received_at) AS now FROM score_replies), u AS (
  SELECT DISTINCT ON (batch_id, reply_no) * FROM score_replies
  WHERE user_id IS NOT NULL AND grade IS NOT NULL AND credit_score BETWEEN -2147483648 AND 2147483647
), w AS (
  SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, batch_id DESC, reply_no DESC) = 1
), d AS (
  SELECT c.user_id, c.income, c.loan_amt, c.created_at,
         CASE WHEN w.user_id IS NULL THEN c.credit_score ELSE w.credit_score END AS credit_score,
         CASE WHEN w.user_id IS NULL THEN c.grade ELSE w.grade END AS grade,
         CASE WHEN w.user_id IS NULL THEN c.created_at ELSE w.received_at END AS dated
  FROM customers c LEFT JOIN w ON c.user_id = w.user_id
), n AS (
  SELECT *, CASE WHEN (credit_score IS NULL OR coalesce(dated <= now - INTERVAL 14 DAY, true)) AND income IS NOT NULL AND loan_amt IS NOT NULL
                 THEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER END AS score
  FROM d, t
)
SELECT user_id, income, loan_amt, coalesce(score, credit_score)::INTEGER AS credit_score,
       CASE WHEN score IS NULL THEN grade WHEN score >= 800 THEN 'A' WHEN score >= 600 THEN 'B' ELSE 'C' END AS grade, created_at
FROM n
