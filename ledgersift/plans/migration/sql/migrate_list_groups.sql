WITH numbered AS (
  SELECT *, try_cast(code AS INT) AS number FROM code_lookup
  WHERE regexp_full_match(code, '[1-9]\d{0,8}')
)
SELECT number AS old_group,
       (row_number() OVER (ORDER BY number)
        + (SELECT coalesce(max(number), 0) FROM numbered WHERE code_set = 'BRANCH_GROUP'))::INT
         AS new_group,
       kind AS list_type, concat('M', label) AS description,
       if(trim(created_by, ' ') <> '', 'SYSTEM', '') AS created_by,
       CASE WHEN regexp_full_match(created_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(created_text, '%Y-%m-%d %H:%M:%S') END AS created
FROM numbered WHERE code_set = 'INCOMING_GROUP'
