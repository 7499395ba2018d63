-- uses: screening_run_hits
SELECT *, CASE WHEN in_a AND in_b THEN 'IDENTICAL'
               WHEN NOT bool_or(in_a) OVER (PARTITION BY base_reference) THEN 'NEW'
               WHEN NOT bool_or(in_b) OVER (PARTITION BY base_reference) THEN 'MISSING'
               ELSE 'CHANGED' END AS status
FROM (
  SELECT base_reference, entity_no, min(run) = 'A' AS in_a, max(run) = 'B' AS in_b
  FROM screening_run_hits GROUP BY base_reference, entity_no
)
