SELECT user_id, income, loan_amt, NULL::INTEGER AS credit_score, NULL::VARCHAR AS grade,
       TIMESTAMPTZ '2026-05-05 00:00:00+00' AS created_at
FROM customers
WHERE credit_score IS NULL
