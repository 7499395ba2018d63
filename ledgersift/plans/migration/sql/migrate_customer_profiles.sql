-- uses: mapped_customers
SELECT target_no, source_key, time_key, full_name, native_name, country, nationality, record_status,
       segment, customer_type,
       CASE WHEN open_date LIKE '0000%' THEN NULL
            WHEN regexp_full_match(open_date, '\d{8}') THEN try_strptime(open_date, '%Y%m%d')
            WHEN regexp_full_match(open_date, '\d{4}-\d\d-\d\d'
                 || '( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?( ?[AaPp][Mm])?)?')
            THEN try_strptime(left(open_date, 10), '%Y-%m-%d')
       END::DATE AS opened
FROM mapped_customers WHERE action = 'INSERT'
QUALIFY row_number() OVER (PARTITION BY target_no ORDER BY source_key) = 1
