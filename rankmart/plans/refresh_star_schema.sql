-- Members of the build keep their rank among the old names; new names follow in order, null last.
WITH good AS (
    SELECT DISTINCT source_path, body FROM landed_responses
    WHERE http_status = 200
      AND CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'OBJECT'
               ELSE FALSE END
),
list_items AS (
    SELECT json_extract(body, '$.results.lists[' || i || ']') AS l
    FROM (SELECT *, unnest(range(COALESCE(json_array_length(body, '$.results.lists'), 0)::BIGINT)) AS i FROM good)
),
books AS (
    SELECT json_extract(l, '$.books[' || i || ']') AS b
    FROM (SELECT *, unnest(range(COALESCE(json_array_length(l, '$.books'), 0)::BIGINT)) AS i FROM list_items)
),
names AS (
    SELECT 'authors_dimension' AS dimension, author AS name, 0 AS fresh FROM entries
    UNION ALL SELECT 'publishers_dimension', publisher, 0 FROM entries
    UNION ALL SELECT 'books_dimension', title, 0 FROM entries WHERE title IS NOT NULL
    UNION ALL SELECT 'authors_dimension', json_extract_string(b, '$.author'), 1 FROM books
    UNION ALL SELECT 'publishers_dimension', json_extract_string(b, '$.publisher'), 1 FROM books
    UNION ALL SELECT 'books_dimension', json_extract_string(b, '$.title'), 1 FROM books
              WHERE json_extract_string(b, '$.title') IS NOT NULL
),
members AS (SELECT dimension, name, MIN(fresh) AS fresh FROM names GROUP BY ALL)
SELECT dimension, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY fresh, name ASC NULLS LAST)::BIGINT AS id,
       name, fresh = 1 AS added
FROM members
