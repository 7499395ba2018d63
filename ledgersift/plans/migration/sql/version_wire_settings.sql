-- uses: expand_screening_settings
WITH latest AS (SELECT max(version_no) FROM code_lookup WHERE code_set = 'WIRE_LIST')
SELECT coalesce((FROM latest), 0) + 1 AS version_no, *
FROM (
  SELECT 'OLD_LIST' AS item_kind, code AS item, (kind = 'Y') IS TRUE AS enabled
  FROM code_lookup WHERE code_set = 'WIRE_LIST'
  UNION ALL
  SELECT DISTINCT 'NEW_LIST', group_no::VARCHAR, false
  FROM expand_screening_settings WHERE module = 'CUSTOMER'
  UNION ALL
  SELECT 'RULE', label, NULL
  FROM code_lookup WHERE code_set = 'WIRE_RULE' AND version_no = (FROM latest)
)
