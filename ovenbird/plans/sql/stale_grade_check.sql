SELECT user_id, credit_score, grade, expected_grade
FROM (SELECT user_id, credit_score, grade,
             CASE WHEN credit_score >= 800 THEN 'A' WHEN credit_score >= 600 THEN 'B'
                  WHEN credit_score IS NOT NULL THEN 'C' END AS expected_grade
      FROM customers)
WHERE grade IS DISTINCT FROM expected_grade
