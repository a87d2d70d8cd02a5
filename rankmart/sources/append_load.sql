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
),
book_items AS (
    SELECT source_path, request_date, body, list_position, l, position,
           json_extract(l, '$.books[' || position || ']') AS b
    FROM (SELECT *, unnest(range(COALESCE(json_array_length(l, '$.books'), 0)::BIGINT))::BIGINT AS position
          FROM list_items)
)
SELECT 'snapshots' AS table_name, ((SELECT COUNT(*) FROM snapshots) + (SELECT COUNT(*) FROM good))::BIGINT AS row_count
UNION ALL SELECT 'lists', ((SELECT COUNT(*) FROM lists) + (SELECT COUNT(*) FROM list_items))::BIGINT
UNION ALL SELECT 'entries', ((SELECT COUNT(*) FROM entries) + (SELECT COUNT(*) FROM book_items))::BIGINT
