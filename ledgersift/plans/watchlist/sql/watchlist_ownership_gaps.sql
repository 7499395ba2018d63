-- uses: watchlist_ownership_list
SELECT * FROM cited_names
WHERE entity_id IN (
  SELECT entity_id FROM entity_categories
  WHERE translate(level_3, '–—', '--') IN (
    SELECT translate(code, '–—', '--') FROM code_lookup WHERE code_set = 'OWNERSHIP_CATEGORY')
)
EXCEPT ALL
SELECT * FROM watchlist_ownership_list
