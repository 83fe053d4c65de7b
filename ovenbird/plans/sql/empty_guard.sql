SELECT user_id, income, loan_amt FROM customers WHERE credit_score IS NULL
