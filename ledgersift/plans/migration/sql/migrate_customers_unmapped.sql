SELECT source_key, target_no, if(matched_key IS NULL, 'INSERT', 'UPDATE') AS action, matched_key,
       coalesce(matched_key, upper(md5('wave-1' || chr(10) || target_no)::UUID::VARCHAR))
         AS customer_key
FROM (SELECT DISTINCT source_key, upper(rtrim(customer_no, ' ')) AS target_no FROM customer_buffer)
LEFT JOIN (
  SELECT upper(rtrim(customer_no, ' ')) AS target_no, min(customer_key) AS matched_key
  FROM customer_master GROUP BY ALL
) USING (target_no)
WHERE source_key IS NOT NULL AND target_no <> ''
