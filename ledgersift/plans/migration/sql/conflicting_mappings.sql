WITH mappings AS (
  SELECT kind, nullif(upper(rtrim(source_no, ' ')), '') AS source_no, xref_id,
         nullif(upper(rtrim(target_no, ' ')), '') AS mapped_no, flag
  FROM key_xref WHERE kind = 'CUSTOMER'
  UNION ALL
  SELECT kind, source_no, xref_id, target_no, NULL FROM key_xref WHERE kind = 'ACCOUNT'
)
SELECT *, first(xref_id) OVER number AS applied_xref_id,
       first(mapped_no) OVER number AS applied_mapped_no, first(flag) OVER number AS applied_flag
FROM mappings WHERE source_no IS NOT NULL
WINDOW number AS (PARTITION BY kind, source_no ORDER BY xref_id)
QUALIFY mapped_no IS DISTINCT FROM applied_mapped_no OR flag IS DISTINCT FROM applied_flag
