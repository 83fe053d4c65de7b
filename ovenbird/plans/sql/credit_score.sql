SELECT user_id, (300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301)::INTEGER AS draw, CASE WHEN income IS NOT NULL THEN least((300 + ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT % 301) + floor(income / 1000) * 10, 990)::INTEGER END AS credit_score
FROM customers
