-- uses: wire_feed
WITH vouchers AS (
  SELECT v.*, ledger[:4] IN ('2317', '2327', '2545') AS special, ledger[:2] = '13' AS lending
  FROM core_txn v ANTI JOIN wire_feed w ON rtrim(w.reference, ' ') = rtrim(v.reference, ' ')
  WHERE kind = 'VOUCHER' AND function_code <> '150000' AND v.reference IS NOT NULL
), sections AS (
  SELECT *, 'LOAN' AS section FROM vouchers
  WHERE trim(reference, ' ') IN (
    SELECT account_no || trim(sub_no, ' ') FROM core_account a
    WHERE a.kind = 'LOAN' AND a.ledger[:2] = '13')
  UNION ALL
  SELECT *, 'SPECIAL' FROM vouchers WHERE special AND function_code <> '029000'
)
SELECT txn_id, section, customer_id, reference, txn_date,
       if(lending OR ledger[:4] IN ('1151', '2252'), 'LNA', 'SAV') AS application_code,
       CASE WHEN (lending OR special) AND principal < 0 THEN -principal
            WHEN ledger[:4] IN ('1151', '2252') AND interest < 0 THEN -interest
            ELSE 0 END::DECIMAL(18, 2) AS amount_in,
       CASE WHEN (lending OR special) AND principal > 0 THEN principal
            WHEN ledger[:4] = '2151' AND interest > 0 THEN interest
            ELSE 0 END::DECIMAL(18, 2) AS amount_out,
       function_code, label AS function_name, if(agent = 'ONLINE', '4', '3') AS teller_type
FROM sections LEFT JOIN code_lookup ON code_set = 'FUNCTION' AND code = function_code
