-- Applies every order to the documents, grouped by the letters of the filters that they fail.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part,
           [if(len(words) < 200, 'A', NULL),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', NULL),
            if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)] AS letters
    FROM texts
), kinds AS (
    SELECT part, [letter FOR letter IN letters IF letter IS NOT NULL] AS fails, count(*) AS n,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS n_good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS n_toxic
    FROM judged GROUP BY part, letters
), filters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), sequences AS (
    SELECT [a.f, b.f, c.f, d.f, e.f] AS sequence
    FROM filters a, filters b, filters c, filters d, filters e
    WHERE len(list_distinct(sequence)) = 5
), outcomes AS (
    SELECT *, list_contains(fails, sequence[step]) AS fails_here,
           list_has_any(fails, sequence[1:step - 1]) AS is_gone
    FROM kinds, sequences, range(1, 6) steps(step)
), counted AS (
    SELECT part, array_to_string(sequence, '') AS filter_order, step::INT AS step,
           sum(if(NOT fails_here AND NOT is_gone, n, 0))::BIGINT AS kept,
           sum(if(fails_here AND NOT is_gone, n, 0))::BIGINT AS removed,
           sum(if(fails_here AND is_gone, n, 0))::BIGINT AS redundant,
           sum(if(fails_here AND len(fails) = 1, n, 0))::BIGINT AS unique_fails,
           sum(if(fails_here AND NOT is_gone, n_good, 0))::BIGINT AS good_lost,
           sum(if(fails_here AND NOT is_gone, n_toxic, 0))::BIGINT AS toxic_lost
    FROM outcomes GROUP BY part, sequence, step
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley,
       filter_order[step] AS "filter"
FROM counted
