-- uses: risk_attribute_changes
SELECT target_no, case_no::INT AS case_no, c.family, c.batch_no,
       CASE WHEN 'complex_structure' NOT IN changed THEN c.complex_structure
            WHEN c.family = 'PERIODIC' THEN p.complex_structure
            ELSE (c.complex_structure OR p.complex_structure) IS TRUE END AS complex_structure,
       CASE WHEN 'bearer_shares' NOT IN changed THEN c.bearer_shares
            ELSE (c.bearer_shares OR f.bearer_shares) IS TRUE END AS bearer_shares,
       CASE WHEN 'restricted' NOT IN changed THEN c.restricted
            WHEN c.family = 'PERIODIC' THEN (c.restricted OR p.restricted) IS TRUE
            WHEN p.restricted THEN true ELSE c.restricted END AS restricted,
       if('flag_mask' IN changed, coalesce(c.flag_mask, 0) | f.flag_mask, c.flag_mask) AS flag_mask,
       if('answer' IN changed, f.answer, c.answer) AS answer,
       'C' AS rescore
FROM (SELECT target_no, unnest(cases) AS c, generate_subscripts(cases, 1) AS case_no
      FROM migrated_targets)
JOIN (SELECT target_no, list(attribute) AS changed FROM risk_attribute_changes GROUP BY ALL)
  USING (target_no)
JOIN merge_risk_profile p USING (target_no)
JOIN merge_risk_flags f USING (target_no)
WHERE c.family IN ('ONBOARDING', 'PERIODIC') AND c.status <> 3
