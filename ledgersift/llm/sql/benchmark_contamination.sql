-- The words of each document that lie in a 13-word window of a benchmark item.
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, len(words) - least(len(words), 13) + 2),
        lambda n: array_to_string(words[n:n + 12], ' '))) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda n: array_to_string(words[n:n + width - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS words_hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (
        SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + width)) AS place
        FROM passages JOIN windows USING (width, phrase))
    GROUP BY id
)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(words_hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
