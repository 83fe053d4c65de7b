SELECT body, count(*) AS sends, min(request_id) AS first_request_id,
       max(request_id) AS last_request_id, count(DISTINCT batch_id) AS batches
FROM score_requests
GROUP BY body
HAVING count(*) > 1
