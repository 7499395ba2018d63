-- uses: customer_feed_classified, shareholder_feed, cash_account_feed, time_deposit_feed
-- uses: loan_feed, other_transaction_feed
SELECT 'wire_feed' AS feed, customer_id, amount_in, amount_out FROM wire_feed
UNION ALL SELECT 'other_transaction_feed', customer_id, amount_in, amount_out
          FROM other_transaction_feed
UNION ALL SELECT 'customer_feed_classified', customer_id, NULL, NULL FROM customer_feed_classified
UNION ALL SELECT 'shareholder_feed', customer_id, NULL, NULL FROM shareholder_feed
UNION ALL SELECT 'cash_account_feed', customer_id, NULL, NULL FROM cash_account_feed
UNION ALL SELECT 'time_deposit_feed', customer_id, NULL, NULL FROM time_deposit_feed
UNION ALL SELECT 'loan_feed', customer_id, NULL, NULL FROM loan_feed
