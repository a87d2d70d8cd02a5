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
SELECT source_path, list_position, position,
       TRY_CAST(json_extract_string(b, '$.rank') AS BIGINT) AS rank,
       TRY_CAST(json_extract_string(b, '$.rank_last_week') AS BIGINT) AS rank_last_week,
       TRY_CAST(json_extract_string(b, '$.weeks_on_list') AS BIGINT) AS weeks_on_list,
       json_extract_string(b, '$.title') AS title,
       json_extract_string(b, '$.author') AS author,
       json_extract_string(b, '$.publisher') AS publisher,
       json_extract_string(b, '$.description') AS description,
       json_extract_string(b, '$.contributor') AS contributor,
       json_extract_string(b, '$.contributor_note') AS contributor_note,
       json_extract_string(b, '$.age_group') AS age_group,
       json_extract_string(b, '$.book_review_link') AS book_review_link,
       json_extract_string(b, '$.amazon_product_url') AS amazon_product_url,
       json_extract_string(b, '$.first_chapter_link') AS first_chapter_link,
       json_extract_string(b, '$.primary_isbn13') AS primary_isbn13
FROM book_items
