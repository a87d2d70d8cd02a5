WITH files AS (SELECT DISTINCT * FROM landed_responses),
classified AS (
    SELECT source_path, request_date, http_status,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN body IS NULL THEN 'unparseable'
                WHEN NOT json_valid(body) THEN 'unparseable'
                WHEN json_type(body) <> 'OBJECT' THEN 'unparseable'
                WHEN COALESCE(json_type(body, '$.results'), 'NULL') <> 'OBJECT' THEN 'no_results'
           END AS reason
    FROM files
)
SELECT * FROM classified WHERE reason IS NOT NULL
