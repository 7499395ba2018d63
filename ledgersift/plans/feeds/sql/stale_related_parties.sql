-- uses: shareholder_feed
SELECT customer_key, p.party_role, upper(rtrim(p.reference, ' ')) AS reference,
       if(count(s.status) = 0, 'REMOVED', 'CLOSED') AS reason, risk_level
FROM (
  SELECT customer_key, risk_level, upper(rtrim(customer_no, ' ')) AS number, unnest(parties) AS p
  FROM customer_master
)
LEFT JOIN shareholder_feed s
  ON upper(rtrim(s.customer_id, ' ')) = number AND s.party_type = p.party_role
 AND upper(rtrim(s.party_id, ' ')) = upper(rtrim(p.reference, ' '))
WHERE number <> ''
  AND number IN (SELECT upper(rtrim(customer_id, ' ')) FROM core_customer
                 WHERE source_system = 'CORE')
  AND p.party_role IN ('BOD', 'MS', 'APP', 'OTH') AND trim(p.reference, ' ') <> ''
  AND p.deleted IS NOT TRUE
GROUP BY 1, 2, 3, 5
HAVING count(*) FILTER (s.status = 'O') = 0
