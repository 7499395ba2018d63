-- uses: staged_history
SELECT target_no, kind AS txn_type, application, final_account, txn_date, reference
FROM staged_history s
WHERE family = 'DETAIL' AND kind IN ('WIRE', 'CHK', 'OTHER') AND NOT EXISTS (
  SELECT 1 FROM txn_history t
  WHERE t.bank = 'TARGET' AND t.customer_key = s.master_key AND t.record_type = s.record_type
    AND t.account_no = s.final_account AND t.reference = s.reference
)
UNION ALL
SELECT target_no, kind, application, final_account, txn_date, NULL
FROM staged_history s
WHERE family = 'DETAIL' AND kind NOT IN ('WIRE', 'CHK', 'OTHER') AND NOT EXISTS (
  SELECT 1 FROM txn_history t
  WHERE t.bank = 'TARGET' AND t.customer_key = s.master_key AND t.record_type = s.record_type
    AND t.account_no = s.final_account AND t.txn_date = s.txn_date
)
