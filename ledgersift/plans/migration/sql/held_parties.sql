-- uses: migrated_targets
SELECT target_no, item.* REPLACE (upper(rtrim(item.reference, ' ')) AS reference)
FROM (SELECT target_no, unnest(parties) AS item FROM migrated_targets)
