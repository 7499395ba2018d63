-- uses: entity_aliases, entity_details
SELECT *
FROM (
  SELECT entity_id, min(alias_name) AS entry_name, max(updated) AS updated
  FROM entity_aliases
  WHERE alias_name IS NOT NULL AND property_bits % 2 <> 0
    AND strength_bits & (SELECT try_cast(label AS INT) FROM code_lookup
                         WHERE code_set = 'SETTING' AND code = 'ALIAS_STRENGTH') <> 0
  GROUP BY entity_id, name_key
)
JOIN entity_details USING (entity_id)
JOIN (
  SELECT entity_id,
         CASE WHEN NOT deleted AND gender IN ('Male', 'Female') THEN left(gender, 1) END AS gender
  FROM feed_entity
) USING (entity_id)
