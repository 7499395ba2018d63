-- uses: staged_risks, ranked_master
SELECT target_no,
       if(i.rank > coalesce(m.rank, 0), ['L', 'M', 'H'][i.rank], m.risk_level) AS risk_level,
       CASE WHEN (i.rank, coalesce(i.score, 0)) > (coalesce(m.rank, 0), coalesce(m.risk_score, 0))
            THEN i.score ELSE m.risk_score END::DECIMAL(20, 2) AS risk_score,
       list_bool_or([i.sar_filed, m.sar_filed]) AS sar_filed,
       list_bool_or([i.complex_structure, m.complex_structure]) AS complex_structure,
       list_bool_or([i.restricted, m.restricted = 'Y']) AS restricted
FROM (
  SELECT target_no, master_key, max(rank) AS rank,
         (max(risk_score) FILTER (rank > 0))::DECIMAL(20, 2) AS score,
         bool_or(sar_filed) AS sar_filed,
         bool_or(complex_structure) AS complex_structure, bool_or(restricted) AS restricted
  FROM staged_risks GROUP BY target_no, master_key
) i
LEFT JOIN ranked_master m ON m.customer_key = master_key
