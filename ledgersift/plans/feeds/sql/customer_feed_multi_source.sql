-- uses: customer_activity_status
WITH core AS (
  SELECT *, (trim(customer_type, ' ') IN ('01', '03')) IS TRUE AS person,
         if(person, ['A02', 'A03', 'A04', 'A06', 'A07', 'A09'],
            ['A01', 'A02', 'A03', 'A05', 'A09']) AS recoded
  FROM core_customer JOIN (SELECT customer_seq, record_status FROM customer_activity_status)
    USING (customer_seq)
  WHERE id_type <> '31' AND private_bank IS DISTINCT FROM 'Y'
), united AS (
  SELECT customer_seq, source_system, customer_id, if(person, 'P', 'N') AS customer_type,
         regexp_replace(english_name, '[\t\r\n]', '', 'g') AS customer_name, record_status,
         if(guarantor = 'Y', 'NCR', if(person, 'RB', 'CB')) AS segment,
         array_to_string(
           [coalesce(recoded[list_position(['01', '02', '03', '04', '05', '06'], token)], token)
            FOR token IN string_split(kyc.purposes, ';')], '~') AS purposes,
         if(person, established, '') AS birth_date,
         if(person, '', established) AS incorporation_date
  FROM core
  UNION ALL
  SELECT customer_seq, source_system, customer_id, customer_type, english_name, status, segment,
         kyc.purposes, if(customer_type = 'P', established, NULL),
         if(customer_type = 'N', established, NULL)
  FROM core_customer WHERE source_system = 'PRIVATE'
)
SELECT customer_seq, row_number() OVER (ORDER BY customer_id, customer_seq) AS row_no,
       * EXCLUDE (customer_seq)
FROM united WHERE trim(customer_id, ' ') <> ''
