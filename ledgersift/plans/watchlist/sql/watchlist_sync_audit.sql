-- uses: watchlist_sync
SELECT *, TIMESTAMP '2026-07-01 00:00:00' AS action_time
FROM (
  SELECT * EXCLUDE (outcome), '01' AS action_code FROM watchlist_sync WHERE outcome = 'INSERT'
  UNION ALL
  SELECT e.store, e.group_no, e.entry_id, e.entity_id, e.entry_name, e.updated, e.deleted,
         e.address, e.city, e.country, e.id_type, e.id_number, e.dob,
         CASE outcome WHEN 'REVIVE' THEN '01' WHEN 'UPDATE' THEN '02' ELSE '03' END
  FROM watchlist_sync s JOIN list_entry e ON e.entry_id = s.old_entry_id
  WHERE outcome <> 'KEEP'
)
