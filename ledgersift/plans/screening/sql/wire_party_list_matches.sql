-- uses: conformed_wires
SELECT DISTINCT txn_id, side, entry_id, matched_name, store, group_no, customer_id
FROM (
  SELECT *, trim(regexp_replace(upper(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS matched_name
  FROM (SELECT txn_id, customer_id, unnest(['ORIGINATOR', 'BENEFICIARY']) AS side,
               unnest([originator_name, beneficiary_name]) AS name
        FROM conformed_wires)
)
JOIN list_entry
  ON trim(regexp_replace(upper(entry_name), '[ \t\r\n]+', ' ', 'g'), ' ') = matched_name
WHERE matched_name <> '' AND store IN ('GLOBAL', 'BRANCH') AND deleted = 'N'
