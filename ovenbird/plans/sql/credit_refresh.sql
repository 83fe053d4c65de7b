SELECT user_id, income, loan_amt,
       CASE WHEN scorable THEN new_score ELSE credit_score END AS credit_score,
       CASE WHEN scorable THEN CASE WHEN new_score >= 800 THEN 'A' WHEN new_score >= 600 THEN 'B' WHEN new_score IS NOT NULL THEN 'C' END ELSE grade END AS grade,
       created_at
FROM (SELECT *, credit_score IS NULL AND income IS NOT NULL AND loan_amt IS NOT NULL AS scorable,
             CASE WHEN income IS NOT NULL THEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER END AS new_score
      FROM customers)
