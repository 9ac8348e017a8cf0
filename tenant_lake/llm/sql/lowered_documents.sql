-- The texts with A to Z lower-cased, and null as empty.
SELECT doc_id, translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
) AS text
FROM documents
