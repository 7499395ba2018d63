-- uses: high_risk_cohort
WITH labels AS (SELECT code_set, code, code || '_' || rtrim(label, ' ') AS text FROM code_lookup)
SELECT customer_key, customer_no, o.text AS occupation_label,
       if(j.code IS NULL, '', j.text) AS job_title_label, i.text AS industry_label,
       coalesce(employer, '') AS employer
FROM high_risk_cohort
LEFT JOIN labels o ON o.code_set = 'OCCUPATION' AND o.code = occupation
LEFT JOIN labels j ON j.code_set = 'JOB_TITLE' AND j.code = job_title
LEFT JOIN labels i ON i.code_set = 'INDUSTRY' AND i.code = industry
