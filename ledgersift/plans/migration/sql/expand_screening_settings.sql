-- uses: migrate_list_groups
WITH setting AS (
  SELECT code, try_cast(label AS INT) AS value FROM code_lookup WHERE code_set = 'SETTING'
)
SELECT code AS screen_point, group_no, kind AS module, false AS enabled,
       coalesce((SELECT value FROM setting WHERE code = 'ALIAS_STRENGTH'), 7) AS alias_strength,
       coalesce((SELECT value FROM setting WHERE code = 'SHORT_NAME_LENGTH'), 0)
         AS short_name_length,
       coalesce((SELECT value FROM setting WHERE code = 'NATIVE_NAME_LENGTH'), 0)
         AS native_name_length
FROM (
  SELECT *, unnest((SELECT list(new_group) FROM migrate_list_groups)) AS group_no
  FROM code_lookup WHERE code_set = 'SCREEN_POINT'
)
WHERE list_contains(group_nos, group_no) IS NOT TRUE
