-- uses: account_layout
SELECT account_seq, account_no AS account_nbr, 'COD' AS application_code, customer_id, branch_nbr,
       opening_date, CASE status WHEN '00' THEN '0' WHEN '01' THEN '1' END AS account_status,
       last_txn AS last_activity, processing_date
FROM account_layout WHERE kind = 'TIME' AND ledger IN ('2327', '2545')
