-- Landed files once each (copies are identical rows) and the good ones among them:
-- status 200 and a body that is a JSON object whose results is an object.
WITH files AS (SELECT DISTINCT * FROM landed_responses),
good AS (
    SELECT * FROM files
    WHERE http_status = 200
      AND CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'OBJECT'
               ELSE FALSE END
),
calendar AS (
    SELECT CAST(generate_series AS DATE) AS request_date
    FROM generate_series(DATE '2021-01-01', DATE '2024-03-08', INTERVAL 7 DAY)
)
SELECT c.request_date,
       (SELECT COUNT(DISTINCT f.source_path) FROM files f
        WHERE f.request_date = c.request_date)::BIGINT AS landed_files
FROM calendar c
WHERE c.request_date NOT IN (SELECT request_date FROM load_log WHERE status = 0)
  AND c.request_date NOT IN (SELECT request_date FROM good)
