WITH vr AS (
  SELECT DISTINCT ON (batch_id, reply_no) *
  FROM score_replies
  WHERE user_id IS NOT NULL AND credit_score IS NOT NULL AND grade IS NOT NULL
)
SELECT user_id, batch_id, reply_no, received_at, credit_score, grade, replies
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS replies FROM vr)
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY received_at DESC, batch_id DESC, reply_no DESC) = 1
