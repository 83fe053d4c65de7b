SELECT user_id, old_score, old_grade, credit_score,
       CASE WHEN credit_score >= 800 THEN 'A' WHEN credit_score >= 600 THEN 'B'
            WHEN credit_score IS NOT NULL THEN 'C' END AS grade
FROM (SELECT user_id, credit_score AS old_score, grade AS old_grade, CASE WHEN income IS NOT NULL THEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER END AS credit_score
      FROM customers)
