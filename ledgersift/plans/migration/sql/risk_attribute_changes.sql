-- uses: merge_risk_profile, merge_risk_flags, migrated_targets
SELECT * FROM (
  SELECT target_no,
         unnest(['complex_structure', 'restricted', 'bearer_shares', 'flag_mask', 'answer'])
           AS attribute,
         unnest([m.complex_structure::VARCHAR, (m.restricted = 'Y')::VARCHAR,
                 m.ext.bearer_shares::VARCHAR, coalesce(m.ext.flag_mask, 0)::VARCHAR,
                 m.answer::VARCHAR]) AS old_value,
         unnest([p.complex_structure::VARCHAR, p.restricted::VARCHAR, f.bearer_shares::VARCHAR,
                 f.flag_mask::VARCHAR, f.answer::VARCHAR]) AS new_value
  FROM merge_risk_profile p
  JOIN merge_risk_flags f USING (target_no)
  JOIN migrated_targets m USING (target_no)
)
WHERE old_value IS DISTINCT FROM new_value
