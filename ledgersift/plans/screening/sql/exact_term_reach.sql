-- uses: june_alerts
-- The exact counts that the sketches estimate.
SELECT term, count(*) AS alerts,
       count(DISTINCT upper(rtrim(regexp_replace(detected_name, '[\r\n]', '', 'g'), ' ')))
         AS party_names,
       count(DISTINCT entity_no) AS entities
FROM june_alerts WHERE term <> '' GROUP BY term
