-- uses: real_wires
SELECT txn_date, count(*) AS vouchers,
       (SELECT count(*) - count(w.reference) FROM real_wires w WHERE w.txn_date = judged.txn_date)
         AS null_wires,
       count(*) FILTER (tolerant) AS kept_tolerant, count(*) FILTER (strict) AS kept_strict
FROM (
  SELECT txn_date,
         reference IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM real_wires w
           WHERE w.txn_date = v.txn_date AND rtrim(w.reference, ' ') = rtrim(v.reference, ' ')
         ) AS tolerant,
         rtrim(reference, ' ') NOT IN (
           SELECT rtrim(w.reference, ' ') FROM real_wires w WHERE w.txn_date = v.txn_date
         ) AS strict
  FROM core_txn v WHERE kind = 'VOUCHER' AND txn_date IS NOT NULL
) judged
GROUP BY txn_date
