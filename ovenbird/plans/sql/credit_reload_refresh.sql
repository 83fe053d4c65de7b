SELECT user_id, income, loan_amt,
       CASE WHEN loan_amt IS NOT NULL THEN new_score END AS credit_score,
       CASE WHEN loan_amt IS NOT NULL THEN CASE WHEN new_score >= 800 THEN 'A' WHEN new_score >= 600 THEN 'B' WHEN new_score IS NOT NULL THEN 'C' END END AS grade,
       TIMESTAMPTZ '2026-05-05 00:00:00+00' AS created_at
FROM (SELECT *, CASE WHEN income IS NOT NULL THEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER END AS new_score FROM customers)
