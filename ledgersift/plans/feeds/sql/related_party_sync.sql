-- uses: shareholder_feed
WITH owners AS (
  SELECT customer_key, parties, upper(rtrim(customer_no, ' ')) AS number,
         coalesce(number <> '' AND number IN (
           SELECT upper(rtrim(customer_id, ' ')) FROM core_customer WHERE source_system = 'CORE'
         ), false) AS synced
  FROM customer_master
), due AS (
  SELECT DISTINCT customer_key, party_type AS party_role, upper(rtrim(party_id, ' ')) AS reference,
         true AS is_open
  FROM owners JOIN shareholder_feed ON upper(rtrim(customer_id, ' ')) = number
  WHERE synced AND status = 'O' AND trim(party_id, ' ') <> ''
), held AS (
  SELECT customer_key, synced, party_no::INTEGER AS party_no, p.party_role,
         upper(rtrim(p.reference, ' ')) AS reference, p.flag_mask, p.deleted
  FROM (SELECT *, unnest(parties) AS p, generate_subscripts(parties, 1) AS party_no FROM owners)
), judged AS (
  SELECT *, CASE
    WHEN (synced AND party_role IN ('BOD', 'MS', 'APP', 'OTH') AND reference <> '') IS NOT TRUE
      THEN 'KEEP'
    WHEN is_open AND deleted THEN 'REVIVE'
    WHEN is_open IS NULL AND deleted IS NOT TRUE THEN 'DELETE'
    ELSE 'KEEP' END AS outcome
  FROM held LEFT JOIN due USING (customer_key, party_role, reference)
)
SELECT customer_key, party_no, party_role, reference, flag_mask,
       if(outcome = 'KEEP', deleted, outcome = 'DELETE') AS deleted, outcome
FROM judged
UNION ALL
SELECT customer_key, NULL, party_role, reference, NULL, false, 'INSERT'
FROM due ANTI JOIN held USING (customer_key, party_role, reference)
