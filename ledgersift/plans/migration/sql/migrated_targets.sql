-- uses: mapped_customers, ranked_master
SELECT target_no, m.*
FROM (SELECT DISTINCT target_no, master_key FROM mapped_customers)
LEFT JOIN ranked_master m ON m.customer_key = master_key
