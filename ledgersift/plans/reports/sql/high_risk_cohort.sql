SELECT * REPLACE ('_' || customer_no AS customer_no, upper(rtrim(id_number, ' ')) AS id_number)
FROM customer_master
WHERE record_status = 'O' AND customer_type = 'P' AND risk_score BETWEEN 70 AND 99
