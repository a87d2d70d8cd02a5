WITH traced AS (
    SELECT s.row_id IS NOT NULL AS is_traced, s.published_date,
           CASE WHEN regexp_full_match(s.published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.published_date AS DATE) END AS week
    FROM entries e
    LEFT JOIN lists l ON e.parent_id = l.row_id
    LEFT JOIN snapshots s ON l.parent_id = s.row_id
)
SELECT CASE WHEN is_traced THEN published_date END AS published_date,
       COUNT(*)::BIGINT AS entry_rows
FROM traced
WHERE NOT is_traced OR week IS NULL OR week < DATE '2020-11-01' OR week > DATE '2024-02-28'
GROUP BY 1
