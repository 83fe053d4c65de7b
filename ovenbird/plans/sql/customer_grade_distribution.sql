SELECT grade, count(*) AS customers, count(credit_score) AS scored,
       min(credit_score) AS min_score, max(credit_score) AS max_score
FROM customers
GROUP BY grade
