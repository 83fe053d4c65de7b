WITH vr AS (
  SELECT DISTINCT ON (batch_id, reply_no) *
  FROM score_replies
  WHERE user_id IS NOT NULL AND credit_score IS NOT NULL AND grade IS NOT NULL
), latest AS (
  SELECT user_id, credit_score AS reply_score, grade AS reply_grade FROM vr
  QUALIFY row_number() OVER (PARTITION BY user_id
                             ORDER BY received_at DESC, batch_id DESC, reply_no DESC) = 1
)
SELECT c.user_id, c.credit_score AS stored_score, c.grade AS stored_grade,
       l.reply_score, l.reply_grade, l.reply_score - c.credit_score AS score_change
FROM customers c JOIN latest l ON c.user_id = l.user_id
