-- uses: high_risk_profile, high_risk_open_cases, high_risk_next_review, high_risk_flags
-- uses: high_risk_occupation
SELECT customer_key, c.customer_no, c.risk_score, sar_date, open_cases, next_review, pep, blacklist,
       negative_news, occupation_label, coalesce(filing_count, 0) AS filing_count
FROM high_risk_cohort c
JOIN high_risk_profile USING (customer_key)
JOIN (SELECT customer_key, count(case_status) AS open_cases FROM high_risk_open_cases GROUP BY ALL)
  USING (customer_key)
JOIN high_risk_next_review USING (customer_key)
JOIN high_risk_flags USING (customer_key)
JOIN high_risk_occupation USING (customer_key)
LEFT JOIN high_risk_sar_history USING (id_number)
