-- uses: migrate_accounts, migrate_account_summaries
SELECT * EXCLUDE (streak),
       row_number() OVER (PARTITION BY target_no, final_account, application, streak
                          ORDER BY yyyymm)::INT AS months_running
FROM (
    SELECT target_no, final_account, application, yyyymm,
           expected_count, actual_count, expected_amount, actual_amount,
           CASE WHEN (actual_amount > expected_amount) IS NOT TRUE THEN 'COUNT'
                WHEN (actual_count > expected_count) IS NOT TRUE THEN 'AMOUNT'
                ELSE 'BOTH' END AS exceeded,
           yyyymm[:4]::INT * 12 + yyyymm[5:]::INT - row_number() OVER (
               PARTITION BY target_no, final_account, application ORDER BY yyyymm) AS streak
    FROM (SELECT target_no, final_account, application, yyyymm,
                 sum(total_cnt)::BIGINT AS actual_count,
                 sum(total_amt)::DECIMAL(28, 2) AS actual_amount
          FROM (SELECT DISTINCT * FROM migrate_account_summaries)
          WHERE regexp_full_match(yyyymm, '[0-9]{4}(0[1-9]|1[0-2])')
          GROUP BY ALL)
    JOIN (SELECT target_no, final_account, application,
                 max(expected_count) AS expected_count, max(expected_amount) AS expected_amount
          FROM migrate_accounts
          GROUP BY ALL) USING (target_no, final_account, application)
    WHERE actual_count > expected_count OR actual_amount > expected_amount)
