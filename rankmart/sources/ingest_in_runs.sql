WITH files AS (SELECT DISTINCT * FROM landed_responses),
judged AS (
    SELECT *, http_status = 200
           AND CASE WHEN json_valid(body)
                    THEN json_type(body) = 'OBJECT' AND COALESCE(json_type(body, '$.results'), '') = 'OBJECT'
                    ELSE FALSE END AS good
    FROM files
),
counted AS (
    SELECT source_path, received_at, COALESCE(good, FALSE) AS good,
           CASE WHEN good THEN COALESCE(json_array_length(body, '$.results.lists'), 0) ELSE 0 END AS list_rows,
           CASE WHEN good THEN json_extract(body, '$.results.lists[*].books') END AS books
    FROM judged
)
SELECT source_path, strftime(received_at, '%Y-%m') AS run, CASE WHEN good THEN 'loaded' ELSE 'rejected' END AS status,
       list_rows::BIGINT AS list_rows,
       COALESCE(list_sum(list_transform(books, lambda b: COALESCE(json_array_length(b), 0)::BIGINT)), 0)::BIGINT AS entry_rows
FROM counted
