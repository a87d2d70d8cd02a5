WITH completed AS (SELECT DISTINCT load_id FROM load_log WHERE status = 0)
SELECT 'snapshot_row_id_repeats' AS "check",
       COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM snapshots GROUP BY row_id HAVING COUNT(*) > 1)), 0)::BIGINT AS failing_rows
UNION ALL SELECT 'list_row_id_repeats',
       COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM lists GROUP BY row_id HAVING COUNT(*) > 1)), 0)::BIGINT
UNION ALL SELECT 'entry_row_id_repeats',
       COALESCE((SELECT SUM(c) FROM (SELECT COUNT(*) c FROM entries GROUP BY row_id HAVING COUNT(*) > 1)), 0)::BIGINT
UNION ALL SELECT 'lists_without_snapshot',
       (SELECT COUNT(*) FROM lists l WHERE NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.row_id = l.parent_id))::BIGINT
UNION ALL SELECT 'entries_without_list',
       (SELECT COUNT(*) FROM entries e WHERE NOT EXISTS (SELECT 1 FROM lists l WHERE l.row_id = e.parent_id))::BIGINT
UNION ALL SELECT 'snapshots_bad_published_date',
       (SELECT COUNT(*) FROM snapshots WHERE NOT COALESCE(
            regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND TRY_CAST(published_date AS DATE) IS NOT NULL, FALSE))::BIGINT
UNION ALL SELECT 'lists_null_list_id', (SELECT COUNT(*) FROM lists WHERE list_id IS NULL)::BIGINT
UNION ALL SELECT 'entries_null_title', (SELECT COUNT(*) FROM entries WHERE title IS NULL)::BIGINT
UNION ALL SELECT 'entries_null_rank', (SELECT COUNT(*) FROM entries WHERE rank IS NULL)::BIGINT
UNION ALL SELECT 'rows_of_incomplete_loads',
       ((SELECT COUNT(*) FROM snapshots WHERE load_id NOT IN (SELECT load_id FROM completed))
        + (SELECT COUNT(*) FROM lists WHERE load_id NOT IN (SELECT load_id FROM completed))
        + (SELECT COUNT(*) FROM entries WHERE load_id NOT IN (SELECT load_id FROM completed)))::BIGINT
