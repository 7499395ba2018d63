SELECT *, regexp_extract(record_type, '^(\S+) ', 1) AS kind,
       CASE WHEN kind IN ('WIRE', 'TTL', 'CTS', 'ACH', 'MOI', 'CHK', 'ATM_CSH', 'ATM_NCSH', 'OTHER',
                          'TRSF', 'CCD', 'DCD')
             AND record_type IN (kind || ' MTHLY FACT', kind || ' MTHLY SMRY')
            THEN right(record_type, 4)
            WHEN kind IN ('WIRE', 'CHK', 'OTHER', 'CTS', 'ACH', 'CASHIERCHK', 'TRSF', 'CCARD',
                          'DCARD')
             AND record_type = kind || ' FACT'
            THEN 'DETAIL'
       END AS family
FROM txn_history
