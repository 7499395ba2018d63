SELECT customer_seq, customer_id,
       CASE WHEN guarantor = 'Y' AND guarantor_status IN ('000', '002') THEN 'O'
            WHEN guarantor = 'Y' AND guarantor_status IN ('001', '003') THEN 'C'
            WHEN guarantor = 'Y' THEN if(status = '1', 'O', 'C')
            WHEN regexp_full_match(opened, '\d{8}')
             AND try_strptime(opened, '%Y%m%d') >= DATE '2026-06-01' THEN 'O'
            WHEN customer_seq IN (
              SELECT customer_seq FROM facility_node WHERE facility_status = '05'
            ) THEN 'O'
            WHEN customer_seq IN (
              SELECT customer_seq FROM core_account
              WHERE kind IN ('CASH', 'TIME') AND dormant <> 'Y'
                AND (list_contains(balance_statuses, '01')
                     OR (case_status = '01' AND product <> '02' AND special_status NOT LIKE '%01%'))
            ) THEN 'O'
            ELSE 'C' END AS record_status
FROM core_customer WHERE source_system = 'CORE'
