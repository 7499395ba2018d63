-- uses: account_layout
SELECT account_seq, account_no || '000' AS account_nbr, 'SAV' AS application_code, customer_id,
       branch_nbr, opening_date, if(status = 'A', '0', '1') AS account_status,
       maintained AS last_activity, processing_date
FROM account_layout WHERE kind = 'CASH' AND NOT starts_with(account_no, '74')
