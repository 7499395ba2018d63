SELECT entity_id, item.level_2, item.level_3
FROM (SELECT entity_id, unnest(categories) AS item FROM feed_entity WHERE status <> 'Inactive')
WHERE NOT item.deleted
