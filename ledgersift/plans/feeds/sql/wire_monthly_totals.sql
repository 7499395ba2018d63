-- uses: wire_feed_stream
WITH dated AS (
  SELECT customer_id, txn_date[:6] AS yyyymm, direction = 'I' AS credit,
         if(credit, amount_in, amount_out) AS amount,
         if(originator_country = beneficiary_country AND length(originator_country) = 2,
            'domestic', 'foreign') AS scope
  FROM wire_feed_stream
  WHERE trim(customer_id, ' ') <> '' AND regexp_full_match(txn_date, '[0-9]{8}')
    AND txn_date >= '0001' AND try_strptime(txn_date, '%Y%m%d') IS NOT NULL
), measured AS (
  SELECT customer_id, yyyymm, wanted,
         coalesce(sum(amount) FILTER (counted), 0) AS total_amt,
         coalesce(sum(amount) FILTER (counted AND credit), 0) AS credit_amt,
         coalesce(sum(amount) FILTER (counted AND NOT credit), 0) AS debit_amt,
         count(*) FILTER (counted) AS total_cnt,
         count(*) FILTER (counted AND credit) AS credit_cnt,
         count(*) FILTER (counted AND NOT credit) AS debit_cnt,
         min(amount) FILTER (counted) AS total_min,
         min(amount) FILTER (counted AND credit) AS credit_min,
         min(amount) FILTER (counted AND NOT credit) AS debit_min,
         max(amount) FILTER (counted) AS total_max,
         max(amount) FILTER (counted AND credit) AS credit_max,
         max(amount) FILTER (counted AND NOT credit) AS debit_max
  FROM (
    SELECT *, wanted IN ('all', scope) AS counted
    FROM (SELECT *, unnest(['all', 'domestic', 'foreign']) AS wanted FROM dated)
  )
  GROUP BY ALL
)
SELECT * EXCLUDE (wanted)
FROM (SELECT * FROM measured WHERE wanted = 'all')
JOIN (SELECT customer_id, yyyymm, COLUMNS('.+_(amt|cnt|min|max)') AS 'domestic_\0'
      FROM measured WHERE wanted = 'domestic') USING (customer_id, yyyymm)
JOIN (SELECT customer_id, yyyymm, COLUMNS('.+_(amt|cnt|min|max)') AS 'foreign_\0'
      FROM measured WHERE wanted = 'foreign') USING (customer_id, yyyymm)
