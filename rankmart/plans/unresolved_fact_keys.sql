-- Fact keys are null when the natural value is null, the lineage is broken, or
-- the date text is empty, invalid or outside the 2020-11-01..2024-02-28 calendar.
WITH f AS (
    SELECT e.title, e.author, e.publisher, l.list_id,
           CASE WHEN regexp_full_match(s.published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.published_date AS DATE) END AS pd,
           CASE WHEN regexp_full_match(s.previous_published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.previous_published_date AS DATE) END AS ppd,
           CASE WHEN regexp_full_match(s.next_published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(s.next_published_date AS DATE) END AS npd
    FROM entries e
    LEFT JOIN lists l ON e.parent_id = l.row_id
    LEFT JOIN snapshots s ON l.parent_id = s.row_id
),
n AS (
    SELECT COUNT(*) AS fact_rows,
           COUNT(*) FILTER (WHERE pd IS NULL OR pd NOT BETWEEN DATE '2020-11-01' AND DATE '2024-02-28') AS published_date_id,
           COUNT(*) FILTER (WHERE ppd IS NULL OR ppd NOT BETWEEN DATE '2020-11-01' AND DATE '2024-02-28') AS previous_published_date_id,
           COUNT(*) FILTER (WHERE npd IS NULL OR npd NOT BETWEEN DATE '2020-11-01' AND DATE '2024-02-28') AS next_published_date_id,
           COUNT(*) FILTER (WHERE title IS NULL) AS book_id,
           COUNT(*) FILTER (WHERE list_id IS NULL) AS list_id,
           COUNT(*) FILTER (WHERE author IS NULL) AS author_id,
           COUNT(*) FILTER (WHERE publisher IS NULL) AS publisher_id
    FROM f
)
SELECT key_name, null_rows::BIGINT AS null_rows, fact_rows::BIGINT AS fact_rows
FROM n UNPIVOT (null_rows FOR key_name IN (published_date_id, previous_published_date_id,
                                           next_published_date_id, book_id, list_id,
                                           author_id, publisher_id))
