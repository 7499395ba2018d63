SELECT customer_seq, customer_id,
       CASE h.holder_type WHEN '01' THEN 'BOD' WHEN '02' THEN 'MS' WHEN '03' THEN 'APP'
                          ELSE 'OTH' END AS party_type,
       coalesce(h.holder_id, concat(customer_id, '_', h.holder_no)) AS party_id,
       coalesce(h.english_name, ' ') AS party_name, h.native_name,
       h.established[:4] || '-' || h.established[5:6] || '-' || right(h.established, 2)
         AS birth_date,
       if(h.status = '1', 'O', 'C') AS status, '2026-06-30' AS processing_date
FROM (SELECT customer_seq, customer_id, unnest(holders) AS h FROM core_customer)
WHERE h.origin = 'CORE'
