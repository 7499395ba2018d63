-- uses: typed_history, mapped_customers
SELECT target_no, kind AS channel, yyyymm,
       sum(COLUMNS('^(.*_amt)$'))::DECIMAL(28, 2) AS "\1",
       sum(COLUMNS('^(.*_cnt)$'))::BIGINT AS "\1",
       min(COLUMNS('^(.*_min)$')) AS "\1", max(COLUMNS('^(.*_max)$')) AS "\1",
       count(*) FILTER (bank = 'SOURCE') AS source_rows,
       count(*) FILTER (bank = 'TARGET') AS target_rows
FROM (SELECT DISTINCT * FROM typed_history WHERE family = 'FACT' AND yyyymm IS NOT NULL)
JOIN (
  SELECT 'SOURCE' AS bank, source_key AS customer_key, target_no FROM mapped_customers
  UNION
  SELECT 'TARGET', master_key, target_no FROM mapped_customers
) USING (bank, customer_key)
GROUP BY target_no, kind, yyyymm
