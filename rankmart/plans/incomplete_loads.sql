WITH ids AS (
    SELECT load_id FROM snapshots UNION SELECT load_id FROM lists UNION SELECT load_id FROM entries
),
unfinished AS (
    SELECT load_id FROM ids
    WHERE load_id NOT IN (SELECT load_id FROM load_log WHERE status = 0)
)
SELECT u.load_id,
       (SELECT MIN(request_date) FROM load_log g WHERE g.load_id = u.load_id) AS request_date,
       (SELECT COUNT(*) FROM snapshots t WHERE t.load_id = u.load_id)::BIGINT AS snapshot_rows,
       (SELECT COUNT(*) FROM lists t WHERE t.load_id = u.load_id)::BIGINT AS list_rows,
       (SELECT COUNT(*) FROM entries t WHERE t.load_id = u.load_id)::BIGINT AS entry_rows
FROM unfinished u
