WITH yearly AS (
  SELECT customer_seq, s.* FROM (SELECT customer_seq, unnest(statements) AS s FROM core_customer)
  WHERE s.period_months = 12 AND s.basis IN ('IFRS', 'GAAP')
), latest AS (
  SELECT customer_seq, basis, statement_no FROM yearly
  QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_seq, basis
    ORDER BY variant_code DESC NULLS LAST, statement_no DESC NULLS LAST)
)
SELECT customer_seq, basis, variant_code, statement_no, currency, item.item_code, item.amount
FROM (
  SELECT *, unnest(line_items) AS item
  FROM yearly JOIN latest USING (customer_seq, basis, statement_no)
)
QUALIFY rank() OVER (PARTITION BY customer_seq ORDER BY basis = 'GAAP') = 1
