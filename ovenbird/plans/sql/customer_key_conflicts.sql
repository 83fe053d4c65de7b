SELECT folded_key, user_id, members
FROM (SELECT upper(trim(user_id)) AS folded_key, user_id,
             count(*) OVER (PARTITION BY upper(trim(user_id))) AS members
      FROM customers)
WHERE members > 1
