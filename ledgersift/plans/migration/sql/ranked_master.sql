SELECT *, CASE risk_level WHEN 'H' THEN 3 WHEN 'M' THEN 2 WHEN 'L' THEN 1 ELSE 0 END AS rank
FROM customer_master
