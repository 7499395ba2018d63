-- uses: replayed_messages
SELECT DISTINCT run, left(upper(rtrim(reference, ' ')), -1) AS base_reference, message_type,
       regexp_replace(h.detected_name, '[\r\n]', '', 'g') AS detected_name,
       regexp_replace(h.list_name, '[\r\n]', '', 'g') AS list_name, h.entity_no, h.rule_code
FROM (SELECT *, unnest(if(len(hits) > 0, hits, [NULL])) AS h FROM replayed_messages)
WHERE trim(reference, ' ') <> ''
