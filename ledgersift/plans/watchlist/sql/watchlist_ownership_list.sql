-- uses: cited_names, entity_categories
SELECT * FROM cited_names
WHERE entity_id IN (
  SELECT entity_id FROM entity_categories
  WHERE level_3 IN (SELECT code FROM code_lookup WHERE code_set = 'OWNERSHIP_CATEGORY')
)
