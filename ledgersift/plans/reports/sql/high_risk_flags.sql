-- uses: high_risk_cohort
SELECT customer_key, customer_no, bits[1] AS blacklist, bits[2] AS pep, bits[3] AS negative_news,
       bits[4] AS foreign_pep, bits[5] AS local_pep, bits[6] AS foreign_org_pep,
       bits[7] AS former_pep, bits[8] AS pep_associate, ext.bearer_shares
FROM (
  SELECT *, CASE WHEN ext IS NOT NULL
                 THEN [if((ext.flag_mask >> n) & 1 = 1, 'Y', 'N') FOR n IN range(8)] END AS bits
  FROM high_risk_cohort
)
