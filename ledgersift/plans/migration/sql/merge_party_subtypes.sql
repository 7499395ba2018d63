-- uses: staged_parties, held_parties
SELECT s.target_no, s.reference, upper(rtrim(s.token, ' ')) AS subtype, min(s.deleted) AS deleted
FROM (SELECT *, unnest(string_split(subtypes, '|')) AS token FROM staged_parties) s
ANTI JOIN (SELECT *, unnest(string_split(subtypes, '|')) AS token FROM held_parties) h
  ON h.party_role = 'OTH' AND h.target_no = s.target_no AND h.reference = s.reference
 AND upper(rtrim(h.token, ' ')) = upper(rtrim(s.token, ' '))
WHERE s.party_role = 'OTH' AND trim(s.token, ' ') <> ''
GROUP BY ALL
