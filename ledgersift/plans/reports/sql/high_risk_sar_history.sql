-- uses: high_risk_cohort
SELECT id_number, min(f.filed) AS first_filed, max(f.filed) AS last_filed, count(*) AS filing_count
FROM (SELECT upper(rtrim(id_number, ' ')) AS id_number, unnest(filings) AS f FROM customer_master)
WHERE id_number <> '' AND id_number IN (SELECT id_number FROM high_risk_cohort)
GROUP BY id_number
