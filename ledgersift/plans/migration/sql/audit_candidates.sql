-- uses: merge_risk_profile, migrate_customer_profiles, migrated_targets
-- Every row that the sample audit could draw.
SELECT customer_type, action, source_level,
       count(*) OVER (PARTITION BY customer_type, action, source_level) AS candidates,
       source_key, target_no, merged_level,
       CASE WHEN merged_level = source_level THEN 'OK'
            WHEN merged_level IS NULL THEN 'MISSING'
            WHEN action = 'UPDATE' AND source_level || merged_level IN ('LM', 'LH', 'MH')
            THEN 'OK_RAISED' ELSE 'MISMATCH' END AS verdict
FROM (
  SELECT DISTINCT r.source_key, target_no, action, r.risk_level AS source_level,
         merged.risk_level AS merged_level,
         if(action = 'UPDATE', held.customer_type, created.customer_type) AS customer_type
  FROM staged_risks r
  JOIN merge_risk_profile merged USING (target_no)
  JOIN migrated_targets held USING (target_no)
  LEFT JOIN migrate_customer_profiles created USING (target_no)
  WHERE r.rank > 0 AND action <> 'UPDATE2'
)
WHERE customer_type IN ('P', 'N')
