-- uses: entity_aliases, entity_categories
SELECT entity_id, id_type, entry_name, updated,
       id_type || '; see the provider for details' AS address
FROM (
  SELECT entity_id, item.id_type, min(item.id_number) AS entry_name
  FROM (SELECT entity_id, unnest(identifiers) AS item FROM feed_entity)
  WHERE NOT item.deleted AND item.id_number IS NOT NULL
    AND item.id_type IN (SELECT code FROM code_lookup WHERE code_set = 'SCREENED_ID_TYPE')
  GROUP BY entity_id, item.id_type, upper(rtrim(item.id_number, ' '))
)
JOIN (SELECT entity_id, max(updated) AS updated FROM entity_aliases GROUP BY ALL) USING (entity_id)
WHERE entity_id IN (
  SELECT entity_id FROM entity_categories
  WHERE level_2 = 'Sanctions Lists'
     OR level_3 IN (SELECT code FROM code_lookup WHERE code_set = 'OWNERSHIP_CATEGORY')
)
