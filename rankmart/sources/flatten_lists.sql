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
list_items AS (
    SELECT source_path, request_date, body, list_position,
           json_extract(body, '$.results.lists[' || list_position || ']') AS l
    FROM (SELECT *, unnest(range(COALESCE(json_array_length(body, '$.results.lists'), 0)::BIGINT))::BIGINT
                    AS list_position
          FROM good)
)
SELECT source_path, list_position,
       TRY_CAST(json_extract_string(l, '$.list_id') AS BIGINT) AS list_id,
       json_extract_string(l, '$.list_name') AS list_name,
       json_extract_string(l, '$.display_name') AS display_name,
       json_extract_string(l, '$.updated') AS updated
FROM list_items
