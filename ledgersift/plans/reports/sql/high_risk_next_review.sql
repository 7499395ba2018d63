-- uses: high_risk_cohort
SELECT customer_key, customer_no, full_name, risk_score,
       strftime(list_min([r.review_date FOR r IN reviews IF r.status = 'P']), '%Y%m%d')
         AS next_review
FROM high_risk_cohort
