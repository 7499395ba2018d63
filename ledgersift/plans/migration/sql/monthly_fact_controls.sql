-- uses: typed_history, mapped_customers
SELECT channel, fate, count(*) AS row_count, sum(total_amt)::DECIMAL(28, 2) AS total_amt,
       sum(total_cnt)::BIGINT AS total_cnt
FROM (
  SELECT kind AS channel, total_amt, total_cnt,
         CASE WHEN source_key IS NULL THEN 'NO_CUSTOMER'
              WHEN EXISTS (SELECT 1 FROM txn_history t
                           WHERE t.bank = 'TARGET' AND t.customer_key = m.master_key
                             AND t.record_type = s.record_type AND t.yyyymm = s.yyyymm)
              THEN 'ALREADY_HELD' ELSE 'LOADED' END AS fate
  FROM typed_history s LEFT JOIN mapped_customers m ON source_key = s.customer_key
  WHERE bank = 'SOURCE' AND family = 'FACT'
)
GROUP BY channel, fate
