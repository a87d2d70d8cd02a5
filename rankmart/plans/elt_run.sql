-- The four reports' row counts over the given raw tables plus the good landed
-- files (each file once), flattened as the ingest job loads them.
WITH files AS (SELECT DISTINCT * FROM landed_responses),
good AS (
    SELECT * FROM files
    WHERE http_status = 200
      AND CASE WHEN json_valid(body)
               THEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'OBJECT'
               ELSE FALSE END
),
list_items AS (
    SELECT body, json_extract(body, '$.results.lists[' || list_position || ']') AS l
    FROM (SELECT *, unnest(range(COALESCE(json_array_length(body, '$.results.lists'), 0)::BIGINT))
                    AS list_position FROM good)
),
book_items AS (
    SELECT body, l, json_extract(l, '$.books[' || position || ']') AS b
    FROM (SELECT *, unnest(range(COALESCE(json_array_length(l, '$.books'), 0)::BIGINT)) AS position
          FROM list_items)
),
traced AS (
    SELECT e.title, e.publisher, e.rank, l.list_id,
           CASE WHEN regexp_full_match(s.published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.published_date AS DATE) END AS week
    FROM entries e
    JOIN lists l ON e.parent_id = l.row_id
    JOIN snapshots s ON l.parent_id = s.row_id
    UNION ALL
    SELECT json_extract_string(b, '$.title'), json_extract_string(b, '$.publisher'),
           TRY_CAST(json_extract_string(b, '$.rank') AS BIGINT),
           TRY_CAST(json_extract_string(l, '$.list_id') AS BIGINT),
           CASE WHEN regexp_full_match(json_extract_string(body, '$.results.published_date'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(json_extract_string(body, '$.results.published_date') AS DATE) END
    FROM book_items
),
kept AS (
    SELECT * FROM traced WHERE week BETWEEN DATE '2020-11-01' AND DATE '2024-02-28'
),
best AS (
    SELECT title, publisher, year(week) AS year, quarter(week) AS quarter, MIN(rank) AS best_rank
    FROM kept WHERE week >= DATE '2021-01-01' AND week < DATE '2024-01-01'
    GROUP BY ALL
),
points AS (
    SELECT publisher, year, quarter,
           SUM(CASE best_rank WHEN 1 THEN 5 WHEN 2 THEN 4 WHEN 3 THEN 3 WHEN 4 THEN 2
                              WHEN 5 THEN 1 ELSE 0 END) AS total_points
    FROM best GROUP BY ALL
),
ranked AS (
    SELECT *, RANK() OVER (PARTITION BY year, quarter ORDER BY total_points DESC) AS r FROM points
)
SELECT 'least_unique_book' AS report, 'ok' AS status,
       LEAST(3, (SELECT COUNT(DISTINCT COALESCE(list_id::VARCHAR, '<null>')) FROM kept))::BIGINT AS row_count
UNION ALL SELECT 'most_weeks_in_top_3', 'ok',
       LEAST(1, (SELECT COUNT(DISTINCT title) FROM kept
                 WHERE title IS NOT NULL AND rank <= 3 AND year(week) = 2022))::BIGINT
UNION ALL SELECT 'publishers_rank', 'ok', (SELECT COUNT(*) FROM ranked WHERE r <= 5)::BIGINT
UNION ALL SELECT 'teams_bought', 'ok',
       (SELECT COUNT(DISTINCT title) FROM kept
        WHERE title IS NOT NULL AND rank IN (1, 3) AND year(week) = 2023)::BIGINT
