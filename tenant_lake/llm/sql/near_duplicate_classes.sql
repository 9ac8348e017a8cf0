-- Every document with the smallest id that it reaches over links of Jaccard similarity 0.8 or more.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), set_sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingled a JOIN shingled b USING (shingle) GROUP BY ALL
), similar_sets AS (
    SELECT one, other FROM intersections
    JOIN set_sizes a ON a.doc_id = one JOIN set_sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable_ids AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable_ids JOIN similar_sets ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM set_sizes JOIN reachable_ids USING (doc_id) GROUP BY ALL
