-- uses: entry_outcomes
SELECT * FROM (
  SELECT stored.entry_id, stored.store, stored.group_no, stored.entity_id, stored.entry_name,
         unnest(['address', 'city', 'country', 'id_type', 'id_number', 'dob']) AS detail,
         unnest([stored.address, stored.city, stored.country, stored.id_type, stored.id_number,
                 stored.dob]) AS stored_value,
         unnest([listed.address, coalesce(listed.city, ''), listed.country, listed.id_type,
                 listed.id_number, listed.dob]) AS feed_value
  FROM entry_outcomes WHERE outcome = 'KEEP' AND is_listed
)
WHERE coalesce(stored_value, '') <> coalesce(feed_value, '')
