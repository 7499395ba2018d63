WITH places AS (
  SELECT entity_id, unnest(addresses) AS item, generate_subscripts(addresses, 1) AS pos
  FROM feed_entity
), documents AS (
  SELECT entity_id, unnest(identifiers) AS item, generate_subscripts(identifiers, 1) AS pos
  FROM feed_entity
), days AS (
  SELECT entity_id, unnest(dates) AS item, generate_subscripts(dates, 1) AS pos FROM feed_entity
), place AS (
  SELECT entity_id, item.* FROM places WHERE NOT item.deleted
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY item.seq NULLS LAST, pos) = 1
), document AS (
  SELECT entity_id, item.* FROM documents WHERE NOT item.deleted
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY item.seq NULLS LAST, pos) = 1
), birth AS (
  SELECT entity_id, item.*,
         item.year_text || '/' || upper(item.month_text) || '/' || item.day_text AS written
  FROM days WHERE NOT item.deleted AND item.date_type = 'Date of Birth'
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY item.seq NULLS LAST, pos) = 1
)
SELECT entity_id, address, left(city, 100) AS city, left(country, 100) AS country,
       CASE WHEN trim(id_type, ' ') <> '' THEN
         (SELECT label FROM code_lookup WHERE code_set = 'SETTING' AND code = 'OTHER_ID_CODE')
       END AS id_type,
       left(id_number, 44) AS id_number,
       CASE WHEN month_text IS NULL OR day_text IS NULL THEN year_text
            WHEN year_text <> '0000' AND regexp_full_match(written, '\d{4}/(\d\d?|[A-Z]{3})/\d\d?')
            THEN strftime(try_strptime(written, ['%Y/%m/%d', '%Y/%b/%d']), '%Y%m%d')
       END AS dob
FROM (SELECT entity_id FROM feed_entity)
LEFT JOIN place USING (entity_id)
LEFT JOIN document USING (entity_id)
LEFT JOIN birth USING (entity_id)
