WITH staged AS (
  SELECT DISTINCT source_key, nullif(upper(rtrim(customer_no, ' ')), '') AS source_no
  FROM customer_buffer WHERE source_key IS NOT NULL
), mapping AS (
  SELECT upper(rtrim(source_no, ' ')) AS number, flag,
         nullif(upper(rtrim(target_no, ' ')), '') AS mapped_no
  FROM key_xref WHERE kind = 'CUSTOMER'
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY xref_id) = 1
), master AS (
  SELECT upper(rtrim(customer_no, ' ')) AS number, min(customer_key) AS held_key
  FROM customer_master GROUP BY ALL
), resolved AS (
  SELECT staged.*, flag, mapped_no, coalesce(mapped_no, source_no) AS target_no, held_key
  FROM staged
  LEFT JOIN mapping ON mapping.number = source_no
  LEFT JOIN master ON master.number = coalesce(mapped_no, source_no)
), tentative AS (
  SELECT *, CASE
    WHEN source_no IS NULL THEN 'SKIPPED'
    WHEN flag = '1' AND mapped_no IS NOT NULL AND held_key IS NOT NULL THEN 'UPDATE'
    WHEN held_key IS NOT NULL THEN 'TAKEN'
    WHEN flag = '1' THEN 'WAITING'
    WHEN mapped_no IS NULL
     AND source_no IN (SELECT mapped_no FROM resolved WHERE mapped_no <> source_no) THEN 'CLAIMED'
    WHEN flag IS NULL
     AND source_no IN (SELECT mapped_no FROM resolved
                       WHERE mapped_no <> source_no AND flag IS DISTINCT FROM '1') THEN 'SKIPPED'
    ELSE 'INSERT' END AS first_action
  FROM resolved
)
SELECT source_key, source_no, target_no, flag,
       CASE WHEN first_action <> 'WAITING' THEN first_action
            WHEN mapped_no IN (SELECT target_no FROM tentative WHERE first_action = 'INSERT')
            THEN 'UPDATE2' ELSE 'SKIPPED' END AS action,
       CASE WHEN first_action = 'UPDATE' THEN held_key END AS master_key
FROM tentative
