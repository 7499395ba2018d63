-- uses: customer_classification
SELECT customer_seq, customer_id, kind AS customer_type,
       coalesce(english_name, native_name) AS customer_name,
       coalesce(english_address, native_address) AS address, country,
       concat(phone_country, phone) AS phone, coalesce(industry, '999999') AS industry,
       if(kind = 'P', founded, '') AS birth_date, if(kind = 'N', founded, '') AS incorporation_date,
       opened, if(sector = '00102', 'Y', 'N') AS is_employee,
       if(kyc.status = '1', kyc.occupation, NULL) AS occupation, c.record_status, c.segment,
       '20260630' AS processing_date
FROM (
  SELECT *,
         CASE WHEN customer_type IN ('01', '03') THEN 'P'
              WHEN customer_type IN ('02', '04') THEN 'N' END AS kind,
         CASE WHEN regexp_full_match(established, '\d{8}')
               AND try_strptime(established, '%Y%m%d') >= DATE '1753-01-01'
              THEN established END AS founded
  FROM core_customer
)
JOIN customer_classification c USING (customer_seq)
