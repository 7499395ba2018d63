-- uses: joint_account_parties
WITH holdings AS (
  SELECT customer_seq, customer_id, h.*
  FROM (SELECT customer_seq, customer_id, unnest(holders) AS h FROM core_customer)
), united AS (
  SELECT customer_seq, customer_id, origin,
         CASE WHEN holder_type IN ('00', '01') THEN 'BOD' WHEN holder_type = '02' THEN 'MS'
              WHEN holder_type = '03' THEN 'APP' ELSE 'OTH' END AS party_type,
         customer_id || '_' || holder_no AS party_id,
         coalesce(english_name, native_name) AS party_name, established AS birth_date,
         if(status = '1', 'O', 'C') AS status
  FROM (SELECT DISTINCT * FROM holdings WHERE origin = 'CORE')
  UNION ALL
  SELECT j.customer_seq, c.customer_id, relation, 'OTH', p.customer_id || '_' || party_seq,
         coalesce(p.english_name, p.native_name), p.established, j.status
  FROM joint_account_parties j
  JOIN core_customer c ON c.customer_seq = j.customer_seq
  JOIN core_customer p ON p.customer_seq = j.party_seq
  UNION ALL
  SELECT customer_seq, customer_id, origin, holder_type, holder_id, english_name, established,
         if(status = '1', 'O', 'C')
  FROM holdings WHERE origin IN ('PRIVATE', 'PORTAL')
)
SELECT * REPLACE (
  birth_date[:4] || '-' || birth_date[5:6] || '-' || right(birth_date, 2) AS birth_date
) FROM united
