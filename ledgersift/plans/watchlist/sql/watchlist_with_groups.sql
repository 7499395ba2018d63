SELECT entry_id, store, group_no, g.label AS group_description,
       CASE g.kind WHEN '2' THEN 'COUNTRY' WHEN '7' THEN 'BIC' ELSE 'NAME' END AS entry_kind,
       CASE g.kind WHEN '2' THEN country ELSE entry_name END AS entry_value,
       upper(rtrim(entry_value, ' ')) AS search_name, entity_id, deleted
FROM list_entry JOIN code_lookup g ON g.code_set = store || '_GROUP' AND g.code = group_no::VARCHAR
WHERE store IN ('GLOBAL', 'BRANCH')
