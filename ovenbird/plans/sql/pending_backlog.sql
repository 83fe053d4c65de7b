SELECT timezone('UTC', created_at)::DATE AS created_on, count(*) AS pending,
       count(*) FILTER (WHERE income IS NOT NULL AND loan_amt IS NOT NULL) AS scorable,
       count(*) FILTER (WHERE income IS NULL OR loan_amt IS NULL) AS missing_fields
FROM customers
WHERE credit_score IS NULL
GROUP BY timezone('UTC', created_at)::DATE
