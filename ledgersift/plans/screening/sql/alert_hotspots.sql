-- uses: june_alerts
SELECT field_path,
       row_number() OVER (PARTITION BY field_path ORDER BY count(*) DESC, term)::INT AS term_rank,
       term, count(*) AS term_alerts, count(DISTINCT message_key) AS term_messages,
       count(*) FILTER (verdict = 'FALSE_HIT') AS false_hits, field_alerts
FROM (SELECT *, count(*) OVER (PARTITION BY field_path) AS field_alerts FROM june_alerts)
WHERE field_path IS NOT NULL AND term <> ''
GROUP BY field_path, term, field_alerts
QUALIFY term_rank <= 10
