-- uses: head_office_lists
SELECT e AS stored, l AS listed, l.store IS NOT NULL AS is_listed,
       CASE WHEN e.store IS NULL THEN 'INSERT'
            WHEN l.store IS NOT NULL AND e.deleted = 'Y' THEN 'REVIVE'
            WHEN l.updated <> e.updated THEN 'UPDATE'
            WHEN l.store IS NULL AND e.deleted = 'N'
             AND e.store || e.group_no IN ('GLOBAL1', 'GLOBAL27', 'GLOBAL10', 'BRANCH5')
            THEN 'DELETE'
            ELSE 'KEEP' END AS outcome
FROM (SELECT * FROM list_entry WHERE store IN ('GLOBAL', 'BRANCH')) e
FULL JOIN head_office_lists l
  ON l.store = e.store AND l.group_no = e.group_no AND l.entity_id = e.entity_id
 AND upper(rtrim(l.entry_name, ' ')) = upper(rtrim(e.entry_name, ' '))
 AND if(l.group_no = 10, upper(rtrim(l.id_type, ' ')), '')
   = if(e.group_no = 10, upper(rtrim(e.id_type, ' ')), '')
