-- uses: high_risk_cohort
SELECT customer_key, customer_no, full_name, batch_no, case_status, queue_name
FROM high_risk_cohort
LEFT JOIN (
  SELECT customer_key, c.batch_no, c.status AS case_status, label AS queue_name
  FROM (SELECT customer_key, unnest(cases) AS c FROM high_risk_cohort)
  JOIN code_lookup ON code_set = 'QUEUE' AND code = c.queue
  WHERE c.family = 'PERIODIC' AND c.status <> 3
) USING (customer_key)
