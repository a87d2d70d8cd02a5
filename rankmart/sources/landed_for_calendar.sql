SELECT DISTINCT source_path, request_date, received_at, http_status, body
FROM landed_responses
WHERE request_date >= DATE '2021-01-01' AND request_date <= DATE '2024-03-08'
  AND (request_date - DATE '2021-01-01') % 7 = 0
