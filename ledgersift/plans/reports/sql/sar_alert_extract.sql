SELECT customer_key, customer_no, full_name, f.filed, f.scenario, label AS scenario_name, f.remark
FROM (SELECT *, unnest(filings) AS f FROM customer_master)
LEFT JOIN code_lookup ON code_set = 'SCENARIO' AND code = f.scenario
WHERE upper(rtrim(customer_no, ' ')) IN (
  SELECT upper(rtrim(customer_no, ' ')) FROM customer_master
  WHERE offshore = 'Y' AND trim(customer_no, ' ') <> ''
)
