-- uses: mapped_customers
SELECT * EXCLUDE (item), item.*,
       CASE item.risk_level WHEN 'H' THEN 3 WHEN 'M' THEN 2 WHEN 'L' THEN 1 ELSE 0 END AS rank
FROM (SELECT source_key, target_no, master_key, action, flag, unnest(risks) AS item
      FROM mapped_customers)
