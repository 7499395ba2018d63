-- uses: customer_decisions
SELECT * FROM customer_decisions JOIN (SELECT DISTINCT * FROM customer_buffer) USING (source_key)
