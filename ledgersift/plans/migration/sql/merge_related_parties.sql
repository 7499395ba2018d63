-- uses: staged_parties, held_parties
WITH incoming AS (
  SELECT target_no, party_role, reference, bit_or(coalesce(flag_mask, 0)) AS mask,
         min(deleted) AS all_deleted
  FROM staged_parties WHERE party_role IN ('APP', 'BOD', 'LA', 'MC', 'MS', 'OTH')
  GROUP BY ALL
)
SELECT target_no, party_role, reference,
       if(mask IS NULL, flag_mask, mask | coalesce(flag_mask, 0)) AS flag_mask, deleted,
       if(mask IS NULL, 'KEEP', 'UPDATE') AS operation
FROM held_parties LEFT JOIN incoming USING (target_no, party_role, reference)
UNION ALL
SELECT *, 'INSERT' FROM incoming ANTI JOIN held_parties USING (target_no, party_role, reference)
