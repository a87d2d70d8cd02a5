-- Ranks and titles that a list week has only in its complete loads or only in landed files.
WITH good AS (
    SELECT DISTINCT source_path, body FROM landed_responses
    WHERE http_status = 200
      AND CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'OBJECT'
               ELSE FALSE END
),
landed_lists AS (
    SELECT json_extract_string(body, '$.results.published_date') AS published_date,
           unnest(json_extract(body, '$.results.lists[*]')) AS l
    FROM good
),
landed_weeks AS (
    SELECT published_date, TRY_CAST(json_extract_string(l, '$.list_id') AS BIGINT) AS list_id, l FROM landed_lists
),
landed AS (
    SELECT published_date, list_id, TRY_CAST(json_extract_string(b, '$.rank') AS BIGINT) AS rank,
           json_extract_string(b, '$.title') AS title
    FROM (SELECT published_date, list_id, unnest(json_extract(l, '$.books[*]')) AS b FROM landed_weeks)
),
loaded_weeks AS (
    SELECT s.published_date, l.list_id, l.row_id
    FROM lists l JOIN snapshots s ON l.parent_id = s.row_id
    WHERE l.load_id IN (SELECT load_id FROM load_log WHERE status = 0)
),
loaded AS (
    SELECT w.published_date, w.list_id, e.rank, e.title FROM entries e JOIN loaded_weeks w ON e.parent_id = w.row_id
),
changes AS (
    SELECT 'loaded' AS side, * FROM (SELECT * FROM loaded EXCEPT SELECT * FROM landed)
    UNION ALL
    SELECT 'landed' AS side, * FROM (SELECT * FROM landed EXCEPT SELECT * FROM loaded)
)
SELECT published_date, list_id, side, rank, title
FROM changes
WHERE (published_date, list_id) IN (SELECT (published_date, list_id) FROM loaded_weeks WHERE published_date IS NOT NULL AND list_id IS NOT NULL)
  AND (published_date, list_id) IN (SELECT (published_date, list_id) FROM landed_weeks WHERE published_date IS NOT NULL AND list_id IS NOT NULL)
