SELECT entity_id, item.*, upper(rtrim(item.alias_name, ' ')) AS name_key
FROM (SELECT entity_id, unnest(aliases) AS item FROM feed_entity)
