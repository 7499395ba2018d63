-- uses: entry_outcomes
SELECT stored.store, stored.group_no, stored.entry_id AS old_entry_id, stored.entity_id,
       stored.entry_name, stored.updated, if(outcome = 'DELETE', 'Y', stored.deleted) AS deleted,
       stored.address, stored.city, stored.country, stored.id_type, stored.id_number, stored.dob,
       outcome
FROM entry_outcomes WHERE outcome IN ('KEEP', 'DELETE')
UNION ALL
SELECT listed.store, listed.group_no, stored.entry_id, listed.entity_id,
       coalesce(stored.entry_name, listed.entry_name), listed.updated, 'N', listed.address,
       coalesce(listed.city, ''), listed.country, listed.id_type, listed.id_number, listed.dob,
       outcome
FROM entry_outcomes WHERE outcome IN ('INSERT', 'REVIVE', 'UPDATE')
