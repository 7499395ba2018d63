-- uses: cash_account_feed, time_deposit_feed, loan_feed
SELECT feed, coalesce(account_nbr, '') AS account_nbr, application_code,
       coalesce(customer_id, '') AS customer_id, coalesce(branch_nbr, '') AS branch_nbr,
       '' AS branch_name, '' AS account_type_code, '' AS account_type_desc, '' AS officer_nbr,
       '' AS officer_name, '' AS current_balance, '' AS available_balance,
       coalesce(opening_date, '') AS opening_date, '' AS closed_date,
       coalesce(account_status, '') AS account_status, '' AS overdraft_limit,
       coalesce(last_activity, '') AS last_activity,
       loan_amount::VARCHAR AS loan_amount, repaid_amount::VARCHAR AS repaid_amount,
       of_loans || '0' AS advance_repayment, coalesce(of_loans || '0', of_terms) AS term_month,
       of_terms AS maturity_date, of_loans || 'Y' AS collateral_flag,
       of_loans AS collateral_type_code, of_loans AS collateral_type_desc,
       '' AS opening_method_code, '' AS opening_method_desc, '' AS product_code, '' AS product_desc,
       '' AS account_purpose_code, '' AS account_purpose_desc, of_loans || '0' AS past_due_amount,
       of_loans AS delinquent_flag, coalesce(of_terms || 'CORE', '') AS core_system, processing_date
FROM (
    SELECT 'loan_feed' AS feed, '' AS of_loans, '' AS of_terms, * FROM loan_feed
    UNION ALL BY NAME
    SELECT 'time_deposit_feed' AS feed, '' AS of_terms, * FROM time_deposit_feed
    UNION ALL BY NAME
    SELECT 'cash_account_feed' AS feed, * FROM cash_account_feed)
