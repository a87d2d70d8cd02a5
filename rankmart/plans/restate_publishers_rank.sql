-- The quarterly publisher ranking without and with the landed files, where the two differ.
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
books AS (
    SELECT published_date, unnest(json_extract(l, '$.books[*]')) AS b FROM landed_lists
),
charted AS (
    SELECT 'loaded' AS origin, s.published_date, e.title, e.publisher, e.rank
    FROM entries e JOIN lists l ON e.parent_id = l.row_id JOIN snapshots s ON l.parent_id = s.row_id
    UNION ALL
    SELECT 'landed', published_date, json_extract_string(b, '$.title'), json_extract_string(b, '$.publisher'),
           TRY_CAST(json_extract_string(b, '$.rank') AS BIGINT)
    FROM books
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(published_date AS DATE) END AS week
    FROM charted
),
best AS (
    SELECT side, title, publisher, year(week)::BIGINT AS year, quarter(week)::BIGINT AS quarter, MIN(rank) AS best_rank
    FROM dated JOIN (VALUES ('before'), ('after')) AS sides(side) ON side = 'after' OR origin = 'loaded'
    WHERE week >= DATE '2021-01-01' AND week < DATE '2024-01-01'
    GROUP BY ALL
),
points AS (
    SELECT side, publisher, year, quarter,
           SUM(CASE WHEN best_rank BETWEEN 1 AND 5 THEN 6 - best_rank ELSE 0 END)::BIGINT AS points
    FROM best
    GROUP BY ALL
),
ranked AS (
    SELECT *, RANK() OVER (PARTITION BY side, year, quarter ORDER BY points DESC)::BIGINT AS place
    FROM points
    QUALIFY place <= 5
)
SELECT publisher AS publisher_name, year, quarter,
       MAX(points) FILTER (side = 'before') AS points_before, MAX(place) FILTER (side = 'before') AS rank_before,
       MAX(points) FILTER (side = 'after') AS points_after, MAX(place) FILTER (side = 'after') AS rank_after
FROM ranked
GROUP BY publisher, year, quarter
HAVING points_before IS DISTINCT FROM points_after OR rank_before IS DISTINCT FROM rank_after
