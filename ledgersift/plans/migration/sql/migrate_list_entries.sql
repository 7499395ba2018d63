-- uses: migrate_list_groups
WITH entries AS (
  SELECT *, [upper(rtrim(coalesce(part, ''), ' '))
             FOR part IN [entry_name, native_name, address, city, country, id_type, id_number, dob,
                          remark]] AS content
  FROM list_entry
), held AS (
  SELECT content, if(g.kind IN ('2', '7'), g.kind, 'other') AS kind
  FROM entries LEFT JOIN code_lookup g ON code_set = 'BRANCH_GROUP' AND code = group_no::VARCHAR
  WHERE store = 'BRANCH'
)
SELECT entry_id,
       CASE list_type WHEN '2' THEN 'COUNTRY' WHEN '7' THEN 'BIC' ELSE 'NAME' END AS destination,
       new_group, entry_name, native_name, country, id_number, deleted,
       if(trim(e.created_by, ' ') <> '', 'SYSTEM', '') AS created_by,
       CASE WHEN regexp_full_match(created_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(created_text, '%Y-%m-%d %H:%M:%S') END AS created
FROM entries e JOIN migrate_list_groups ON old_group = group_no
ANTI JOIN held
  ON held.content = e.content AND held.kind = if(list_type = '7', '7', 'other') AND list_type <> '2'
WHERE store = 'INCOMING' AND list_type <> '6'
