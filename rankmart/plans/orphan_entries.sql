SELECT e.row_id, e.load_id,
       CASE WHEN l.row_id IS NULL THEN 'list' ELSE 'snapshot' END AS missing
FROM entries e
LEFT JOIN lists l ON e.parent_id = l.row_id
LEFT JOIN snapshots s ON l.parent_id = s.row_id
WHERE s.row_id IS NULL
