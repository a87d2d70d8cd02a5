-- Every entry with its list number and list-week dates; missing links give nulls.
SELECT e.row_id, l.list_id,
       CASE WHEN regexp_full_match(s.published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(s.published_date AS DATE) END AS published_date,
       CASE WHEN regexp_full_match(s.previous_published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(s.previous_published_date AS DATE) END AS previous_published_date,
       CASE WHEN regexp_full_match(s.next_published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(s.next_published_date AS DATE) END AS next_published_date
FROM entries e
LEFT JOIN lists l ON e.parent_id = l.row_id
LEFT JOIN snapshots s ON l.parent_id = s.row_id
