-- uses: mapped_customers
SELECT source_key, source_no, target_no, flag, action,
       source_key NOT IN (SELECT source_key FROM mapped_customers) AS mismatch,
       (SELECT count(*) FROM mapped_customers WHERE target_no = d.target_no) AS sources_on_number
FROM customer_decisions d
WHERE flag IN ('2', '3') AND target_no <> source_no
