SELECT user_id, income, loan_amt, credit_score, grade, created_at FROM customers
