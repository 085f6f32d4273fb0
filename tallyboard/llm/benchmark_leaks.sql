WITH texts AS (
    SELECT id, is_item, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
), words AS (
    SELECT id, is_item, text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT id, is_item, place, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM words
), windows AS (
    SELECT DISTINCT id AS item_id, phrase FROM ahead WHERE is_item AND (len(phrase) = 10 OR place = 1)
), phrases AS (
    SELECT id, place, phrase[:size] AS phrase
    FROM ahead JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(phrase)
    WHERE NOT is_item
), hits AS (
    SELECT id, item_id::varchar AS item, unnest(range(place, place + len(phrase))) AS place
    FROM phrases JOIN windows USING (phrase)
), leaks AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item) AS found,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (id)
WHERE NOT is_item
