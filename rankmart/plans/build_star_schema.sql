SELECT 'authors_dimension' AS table_name,
       ((SELECT COUNT(DISTINCT author) FROM entries)
        + (SELECT COUNT(*) > 0 FROM entries WHERE author IS NULL)::INT)::BIGINT AS row_count
UNION ALL SELECT 'publishers_dimension',
       ((SELECT COUNT(DISTINCT publisher) FROM entries)
        + (SELECT COUNT(*) > 0 FROM entries WHERE publisher IS NULL)::INT)::BIGINT
UNION ALL SELECT 'books_dimension', (SELECT COUNT(DISTINCT title) FROM entries)::BIGINT
UNION ALL SELECT 'lists_dimension',
       (SELECT COUNT(*) FROM (SELECT DISTINCT list_id, list_name, display_name, updated
                              FROM lists WHERE list_id IS NOT NULL))::BIGINT
UNION ALL SELECT 'dates_dimension', 1215::BIGINT
UNION ALL SELECT 'best_sellers_facts', (SELECT COUNT(*) FROM entries)::BIGINT
