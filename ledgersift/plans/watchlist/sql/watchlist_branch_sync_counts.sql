-- uses: watchlist_strong_alias_list, watchlist_ownership_list, watchlist_identifier_list
SELECT coalesce(e.store, l.store) AS store, coalesce(e.group_no, l.group_no) AS group_no,
       CASE WHEN e.store IS NULL THEN 'INSERT'
            WHEN l.store IS NOT NULL AND e.deleted = 'Y' THEN 'REVIVE'
            WHEN l.updated <> e.updated THEN 'UPDATE'
            WHEN l.store IS NULL AND e.deleted = 'N'
             AND e.store || e.group_no IN ('GLOBAL1', 'BRANCH27', 'BRANCH29') THEN 'DELETE'
            ELSE 'KEEP' END AS outcome,
       count(*) AS entries
FROM (SELECT * FROM list_entry WHERE store IN ('GLOBAL', 'BRANCH')) e
FULL JOIN (
  SELECT 'GLOBAL' AS store, 1 AS group_no, * FROM watchlist_strong_alias_list
  UNION ALL BY NAME SELECT 'BRANCH' AS store, 27 AS group_no, * FROM watchlist_ownership_list
  UNION ALL BY NAME SELECT 'BRANCH' AS store, 29 AS group_no, * FROM watchlist_identifier_list
) l
  ON l.store = e.store AND l.group_no = e.group_no AND l.entity_id = e.entity_id
 AND upper(rtrim(l.entry_name, ' ')) = upper(rtrim(e.entry_name, ' '))
 AND if(l.group_no = 29, upper(rtrim(l.id_type, ' ')), '')
   = if(e.group_no = 29, upper(rtrim(e.id_type, ' ')), '')
GROUP BY ALL
