SELECT node_id AS root_id, item.*
FROM (SELECT node_id, unnest(collateral) AS item FROM facility_node)
WHERE item.collateral_type IN (SELECT code FROM code_lookup WHERE code_set = 'COLLATERAL_TYPE')
