-- uses: high_risk_sar_history
SELECT customer_key, customer_no, full_name, native_name, '_' || branch AS branch,
       strftime(opened, '%Y%m%d') AS opened, coalesce(nationality, '') AS nationality, risk_level,
       risk_score, if(customer_level = 2, 'Y', 'N') AS dormant,
       if(sar_filed, 'Y', 'N') AS sar_filed,
       if(c.sar_filed, strftime(coalesce(first_filed, sar_updated), '%Y%m%d'), '') AS sar_date,
       suspicious, if(offshore = 'Y', 'Y', 'N') AS offshore
FROM high_risk_cohort c LEFT JOIN high_risk_sar_history USING (id_number)
