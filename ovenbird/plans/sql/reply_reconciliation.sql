WITH vr AS (
  SELECT DISTINCT ON (batch_id, reply_no) *
  FROM score_replies
  WHERE user_id IS NOT NULL AND credit_score IS NOT NULL AND grade IS NOT NULL
), named AS (
  SELECT user_id, count(*) AS replies FROM vr GROUP BY user_id
)
SELECT coalesce(c.user_id, n.user_id) AS user_id,
       CASE WHEN c.user_id IS NULL THEN 'unknown_user'
            WHEN c.credit_score IS NULL AND n.user_id IS NOT NULL THEN 'answered'
            WHEN c.credit_score IS NULL THEN 'unanswered'
            ELSE 'scored_again' END AS state,
       coalesce(n.replies, 0) AS replies
FROM customers c
FULL OUTER JOIN named n ON c.user_id = n.user_id
WHERE c.credit_score IS NULL AND c.user_id IS NOT NULL OR n.user_id IS NOT NULL
