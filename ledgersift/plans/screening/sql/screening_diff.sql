-- uses: screening_run_hits
WITH hits AS (
  SELECT run, base_reference, coalesce(upper(rtrim(detected_name, ' ')), '') AS detected_name,
         entity_no
  FROM screening_run_hits
), a AS (SELECT * EXCLUDE (run) FROM hits WHERE run = 'A'),
   b AS (SELECT * EXCLUDE (run) FROM hits WHERE run = 'B')
SELECT *, 'A' AS only_in FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT *, 'B' FROM (FROM b EXCEPT FROM a)
