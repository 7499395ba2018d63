-- uses: daily_feed_rows
SELECT feed, customer_id, count(*) AS row_count
FROM daily_feed_rows ANTI JOIN customer_feed_classified USING (customer_id)
WHERE feed <> 'customer_feed_classified'
GROUP BY feed, customer_id
