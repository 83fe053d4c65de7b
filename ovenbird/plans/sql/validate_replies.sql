WITH d AS (
  SELECT DISTINCT ON (batch_id, reply_no) batch_id, reply_no, user_id, credit_score, grade
  FROM score_replies
), e AS (
  SELECT *, list_filter([CASE WHEN user_id IS NULL THEN 'user_id' END,
                         CASE WHEN credit_score IS NULL THEN 'credit_score' END,
                         CASE WHEN grade IS NULL THEN 'grade' END], lambda x: x IS NOT NULL) AS errors
  FROM d
)
SELECT batch_id, reply_no, user_id, credit_score, grade, len(errors) = 0 AS valid,
       bool_and(len(errors) = 0) OVER (PARTITION BY batch_id) AS batch_valid, errors
FROM e
