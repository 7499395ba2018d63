-- uses: watchlist_sync
SELECT coalesce(
         old_entry_id,
         (SELECT coalesce(max(entry_id), 0) FROM list_entry WHERE store = 'BRANCH')
         + row_number() OVER (PARTITION BY outcome ORDER BY entity_id, entry_name)
       ) AS entry_id,
       entity_id, entry_name, outcome = 'INSERT' AS is_new
FROM watchlist_sync
WHERE store = 'BRANCH' AND group_no = 5
