-- The probability of default of each rating grade, in percent.
WITH grades(grade, percent) AS (VALUES
  ('1', 0.05), ('2+', 0.085), ('2-', 0.0914), ('3+', 0.0978), ('3-', 0.1042), ('4+', 0.1781),
  ('4-', 0.2857), ('5+', 0.4231), ('5-', 0.7344), ('6+', 0.9265), ('6-', 1.2224), ('7+', 2.7251),
  ('7-', 3.526), ('8+', 4.1566), ('8-', 6.6549), ('9', 17.441), ('10', 34.4568), ('D', 100),
  ('P1+', 0.4231), ('P1', 0.7344), ('P1-', 0.9265)
)
SELECT customer_seq, a.form_no, a.form_version, a.grade,
       if(a.form_version = 'OLD', a.default_rate::VARCHAR, coalesce(g.percent::VARCHAR, ''))
         AS default_percent,
       label AS tool_name,
       CASE WHEN regexp_full_match(a.assessed, '\d{4}/\d\d/\d\d') AND a.assessed NOT LIKE '0000%'
            THEN try_strptime(a.assessed, '%Y/%m/%d')::DATE END AS assessed,
       list_aggregate(a.reasons, 'string_agg', ';') AS reasons
FROM (SELECT customer_seq, unnest(assessments) AS a FROM core_customer)
LEFT JOIN grades g ON g.grade = a.grade
LEFT JOIN code_lookup ON code_set = 'TOOL' AND code = a.tool
WHERE a.form_version IN ('OLD', 'A', 'B')
