SELECT user_id, income, (floor(income / 1000) * 10)::BIGINT AS income_bonus
FROM customers
