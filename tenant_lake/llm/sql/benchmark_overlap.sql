-- The words of every document that lie in a ten-word window of a benchmark item, and those items.
WITH item_words AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 10) AS width
    FROM benchmark WHERE text IS NOT NULL
), item_windows AS (
    SELECT item, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS ngram
    FROM item_words WHERE width > 0
), doc_words AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_documents
), doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS ngram
    FROM doc_words, (SELECT DISTINCT width FROM item_words WHERE width > 0)
), hit_words AS (
    SELECT doc_id, item, unnest(range(first, first + width)) AS place
    FROM doc_windows JOIN item_windows USING (ngram)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM doc_words LEFT JOIN hit_words USING (doc_id) GROUP BY doc_id, n_words
