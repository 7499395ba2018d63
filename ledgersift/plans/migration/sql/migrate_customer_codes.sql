-- uses: mapped_customers
SELECT target_no, code_kind, code FROM (
  SELECT *, 'PRODUCT' AS code_kind, unnest(string_split(products, '|')) AS code
  FROM mapped_customers
  UNION ALL
  SELECT *, 'PURPOSE', unnest(string_split(purposes, '|')) FROM mapped_customers
)
WHERE action = 'INSERT' AND trim(code, ' ') <> ''
