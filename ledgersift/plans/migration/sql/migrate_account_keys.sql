WITH numbers AS (
  SELECT unnest(accounts).account_no AS source_account FROM customer_buffer
  UNION
  SELECT account_no FROM txn_history WHERE bank = 'SOURCE'
)
SELECT source_account, padded, coalesce(target_no, 'M' || source_account) AS final_account,
       target_no IS NOT NULL AS mapped
FROM (
  SELECT source_account, repeat('0', 25 - length(source_account)) || source_account AS padded
  FROM numbers WHERE trim(source_account, ' ') <> ''
)
LEFT JOIN (
  SELECT source_no AS padded, target_no FROM key_xref WHERE kind = 'ACCOUNT'
  QUALIFY row_number() OVER (PARTITION BY source_no ORDER BY xref_id) = 1
) USING (padded)
