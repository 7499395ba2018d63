-- uses: customer_decisions
SELECT source_key, source_no, target_no, action, master_key,
       CASE WHEN action IN ('INSERT', 'UPDATE2')
            THEN upper(md5('wave-1' || chr(10) || target_no)::UUID::VARCHAR) END AS new_key
FROM customer_decisions
