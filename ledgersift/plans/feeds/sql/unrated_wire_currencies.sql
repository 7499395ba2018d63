-- uses: real_wires, latest_fx_rates
SELECT txn_date, currency, count(*) AS wires, sum(amount)::DECIMAL(28, 2) AS total_amount,
       max(amount) AS largest_amount
FROM real_wires ANTI JOIN latest_fx_rates USING (currency)
WHERE currency IS DISTINCT FROM 'USD'
GROUP BY txn_date, currency
