-- Landed files once each (copies are identical rows) and the good ones among them:
-- status 200 and a body that is a JSON object whose results is an object.
WITH files AS (SELECT DISTINCT * FROM landed_responses),
good AS (
    SELECT * FROM files
    WHERE http_status = 200
      AND CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'OBJECT'
               ELSE FALSE END
)
SELECT source_path, request_date,
       json_extract_string(body, '$.results.bestsellers_date') AS bestsellers_date,
       json_extract_string(body, '$.results.published_date') AS published_date,
       json_extract_string(body, '$.results.previous_published_date') AS previous_published_date,
       json_extract_string(body, '$.results.next_published_date') AS next_published_date
FROM good
