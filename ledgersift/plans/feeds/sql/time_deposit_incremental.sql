SELECT account_seq, account_no, a.status, a.opened,
       if(maintained >= last_txn, maintained, last_txn) AS last_touched, c.customer_id,
       b.label AS branch_name
FROM core_account a
LEFT JOIN core_customer c USING (customer_seq)
LEFT JOIN code_lookup b ON b.code_set = 'BRANCH' AND b.code = branch
WHERE a.kind = 'TIME' AND starts_with(product, '3') AND transfer_account IN (repeat('0', 16), '')
  AND CASE a.status
        WHEN '00' THEN greatest(a.opened, maintained) >= '20260601' OR last_txn = '20260630'
        WHEN '07' THEN last_touched = '20260630'
      END
