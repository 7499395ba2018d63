-- uses: daily_feed_rows
SELECT f.feed, DATE '2026-06-30' AS processing_date, count(r.feed) AS row_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(amount_in), no_amount) AS amount_in,
       coalesce(sum(amount_out), no_amount) AS amount_out
FROM (VALUES ('customer_feed_classified', NULL), ('shareholder_feed', NULL),
             ('cash_account_feed', NULL), ('time_deposit_feed', NULL), ('loan_feed', NULL),
             ('wire_feed', 0), ('other_transaction_feed', 0)) AS f(feed, no_amount)
LEFT JOIN daily_feed_rows r ON r.feed = f.feed
GROUP BY f.feed, no_amount
