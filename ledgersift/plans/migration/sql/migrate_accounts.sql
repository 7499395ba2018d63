-- uses: mapped_customers, migrate_account_keys
SELECT target_no, source_account, final_account, item.application, item.branch, item.status,
       item.balance, item.expected_count, item.expected_amount
FROM (SELECT target_no, unnest(accounts) AS item FROM mapped_customers WHERE action = 'INSERT')
JOIN migrate_account_keys ON source_account = item.account_no
ANTI JOIN (SELECT unnest(accounts) AS staged FROM customer_buffer)
  ON staged.account_no = final_account
ANTI JOIN (SELECT unnest(accounts) AS held FROM customer_master)
  ON held.account_no = final_account AND held.application = item.application
