SELECT user_id, credit_score,
       CASE WHEN credit_score >= 800 THEN 'A' WHEN credit_score >= 600 THEN 'B' ELSE 'C' END AS grade
FROM (SELECT user_id, CASE WHEN income IS NOT NULL THEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER END AS credit_score
      FROM customers
      WHERE credit_score IS NULL AND income IS NOT NULL AND loan_amt IS NOT NULL)
