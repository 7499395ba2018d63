-- uses: entity_aliases
WITH citations AS (
  SELECT entity_id, string_agg(cite, ';' ORDER BY pos) AS joined
  FROM (SELECT entity_id, unnest(list_refs) AS cite, generate_subscripts(list_refs, 1) AS pos
        FROM feed_entity)
  GROUP BY entity_id
)
SELECT entity_id, entry_name, updated,
       CASE WHEN length(rtrim(joined, ' ')) >= 400
            THEN 'See the provider for further information' ELSE joined END AS address
FROM (
  SELECT entity_id, min(alias_name) AS entry_name, max(updated) AS updated
  FROM entity_aliases
  WHERE alias_name IS NOT NULL AND subtype IS DISTINCT FROM 'OSN'
  GROUP BY entity_id, name_key
)
LEFT JOIN citations USING (entity_id)
