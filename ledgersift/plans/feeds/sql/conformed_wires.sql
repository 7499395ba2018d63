-- uses: real_wires, latest_fx_rates
SELECT txn_id, reference, customer_id, if(inbound, 'I', 'O') AS direction, txn_date,
       if(inbound, dollars, 0)::DECIMAL(24, 2) AS amount_in,
       if(inbound, 0, dollars)::DECIMAL(24, 2) AS amount_out,
       regexp_replace(bank_name, '[\t\r\n]', '', 'g') AS bank_name,
       ordering_bic[5:6] AS originator_country, intermediary_bic[5:6] AS intermediary_country,
       beneficiary_bic[5:6] AS beneficiary_country,
       if(originator_1 LIKE '/%', originator_1, '') AS originator_id,
       if(originator_1 LIKE '/%', originator_2, '') AS originator_name,
       if(inbound, regexp_replace(concat(line_1, line_2), '[\t\r\n]', '', 'g'), line_1 || line_2)
         AS beneficiary_name
FROM (
  SELECT *, kind = 'WIRE_IN' AS inbound,
         round(amount::DECIMAL(20, 2) * coalesce(usd_rate, 1), 2) AS dollars,
         ltrim(beneficiary_1, ' ') AS line_1, ltrim(beneficiary_2, ' ') AS line_2
  FROM real_wires LEFT JOIN latest_fx_rates USING (currency)
)
