-- uses: customer_product_holdings
-- traits spells out guarantor, institution, sector (special, regular or none) and products.
WITH described AS (
  SELECT *, if(guarantor = 'Y', 'G', '-') || if(financial_institution = 'Y', 'I', '-')
            || CASE WHEN sector = '00706' THEN 'S' WHEN sector IS NOT NULL THEN 'R' ELSE '?' END
            || if(has_products, 'P', '-') AS traits
  FROM core_customer JOIN customer_product_holdings USING (customer_seq)
), classed AS (
  SELECT *, CASE traits
    WHEN '--SP' THEN 'A2' WHEN '--S-' THEN 'A1' WHEN '--RP' THEN 'B2'
    WHEN '--R-' THEN if(opened BETWEEN '20260624' AND '20260630', 'B1_OPEN', 'B1_CLOSE')
    WHEN '-IS-' THEN 'C1' WHEN 'G-R-' THEN 'D1' WHEN 'G-S-' THEN 'E1'
    ELSE if(sector = '00717', 'F1', 'ELSE') END AS customer_class
  FROM described
)
SELECT customer_seq, customer_class,
       CASE WHEN customer_id = 'SUSPENSE001' OR customer_class IN ('B1_CLOSE', 'D1', 'E1') THEN 'C'
            WHEN customer_class IN ('B1_OPEN', 'C1') OR status = '1' THEN 'O'
            ELSE 'C' END AS record_status,
       CASE WHEN customer_class IN ('A1', 'F1') THEN 'ID'
            WHEN customer_class IN ('B1_CLOSE', 'C1', 'D1', 'E1') THEN 'NCR'
            ELSE 'CB' END AS segment
FROM classed
