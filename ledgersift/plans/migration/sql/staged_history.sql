-- uses: typed_history, mapped_customers, migrate_account_keys
SELECT h.*, target_no, master_key, coalesce(k.final_account, 'M' || account_no) AS final_account
FROM typed_history h
JOIN mapped_customers ON source_key = h.customer_key
LEFT JOIN migrate_account_keys k ON source_account = account_no
WHERE bank = 'SOURCE'
