-- uses: staged_customers
SELECT action, count(source_key) AS sources, count(DISTINCT target_no) AS targets,
       coalesce(sum(len(accounts)), 0)::BIGINT AS accounts
FROM (SELECT unnest(['UPDATE', 'INSERT', 'UPDATE2', 'TAKEN', 'CLAIMED', 'SKIPPED']) AS action)
LEFT JOIN staged_customers USING (action)
GROUP BY action
