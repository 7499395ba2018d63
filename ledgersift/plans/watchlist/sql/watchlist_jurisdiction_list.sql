-- uses: watchlist_primary_list
SELECT * FROM (
  SELECT *, 'NAME' AS origin FROM watchlist_primary_list
  UNION ALL
  SELECT e.entity_id, full_name, strftime(updated_utc, '%Y%m%d'), d.* EXCLUDE (entity_id),
         'DECEASED'
  FROM feed_entity e JOIN entity_details d ON d.entity_id = e.entity_id
  WHERE deceased AND full_name IS NOT NULL
    AND e.entity_id NOT IN (SELECT entity_id FROM watchlist_primary_list)
)
WHERE entity_id IN (
  SELECT entity_id FROM (SELECT entity_id, unnest(list_refs) AS cite FROM feed_entity)
  WHERE cite ILIKE '%Island Treasury%'
)
