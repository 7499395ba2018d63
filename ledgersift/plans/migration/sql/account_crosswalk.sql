-- uses: mapped_customers, migrate_account_keys
SELECT DISTINCT source_key, source_account, source_no, target_no,
       if(action = 'INSERT', 'SOURCE_ONLY', 'SHARED') AS category,
       if(mapped, final_account, NULL) AS mapped_account
FROM (SELECT *, unnest(accounts) AS item FROM mapped_customers WHERE action <> 'UPDATE2')
JOIN migrate_account_keys ON source_account = item.account_no
