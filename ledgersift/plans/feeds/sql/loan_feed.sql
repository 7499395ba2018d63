-- uses: account_layout, latest_fx_rates
WITH loans AS (
  SELECT *, CASE product WHEN 'LL' THEN loan WHEN 'LN' THEN loan WHEN 'NG' THEN bill END AS terms
  FROM account_layout WHERE kind = 'LOAN' AND starts_with(ledger, '13')
), converted AS (
  SELECT loans.*, terms.amount::DECIMAL(20, 2) * coalesce(t.usd_rate, 1) AS principal,
         balance::DECIMAL(20, 2) * coalesce(b.usd_rate, 1) AS owed
  FROM loans
  LEFT JOIN latest_fx_rates t ON t.currency = terms.currency
  LEFT JOIN latest_fx_rates b ON b.currency = loans.currency
)
SELECT account_seq, account_no || sub_no AS account_nbr, 'LNA' AS application_code, customer_id,
       branch_nbr, opening_date, if(status = '4', '1', '0') AS account_status,
       coalesce(terms.dated, '19000101') AS last_activity, processing_date,
       coalesce(round(principal, 2), 0)::DECIMAL(24, 2) AS loan_amount,
       coalesce(round(principal - owed, 2), 0)::DECIMAL(24, 2) AS repaid_amount
FROM converted
