-- uses: staged_history
SELECT target_no, kind AS channel, application, final_account, yyyymm,
       COLUMNS('^(total|credit|debit)_')
FROM staged_history s
WHERE family = 'SMRY' AND NOT EXISTS (
  SELECT 1 FROM txn_history t
  WHERE t.bank = 'TARGET' AND t.customer_key = s.master_key AND t.record_type = s.record_type
    AND t.yyyymm = s.yyyymm AND t.account_no = s.final_account
)
