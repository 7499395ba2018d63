-- uses: entity_aliases, entity_details
SELECT *
FROM (
  SELECT entity_id, min(alias_name) AS entry_name, max(updated) AS updated
  FROM entity_aliases
  WHERE alias_name IS NOT NULL AND property_bits % 2 <> 0
  GROUP BY entity_id, name_key
)
JOIN entity_details USING (entity_id)
