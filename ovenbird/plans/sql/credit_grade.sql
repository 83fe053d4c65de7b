SELECT user_id, credit_score,
       CASE WHEN credit_score >= 800 THEN 'A' WHEN credit_score >= 600 THEN 'B'
            WHEN credit_score IS NOT NULL THEN 'C' END AS computed_grade
FROM customers
