-- The columns of language_model_scores that follow from the counts alone.
WITH text_tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM lowered_documents
), token_counts AS (
    SELECT token, count(*) AS n FROM text_tokens WHERE NOT held_out GROUP BY token
), corpus_size AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_words FROM token_counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_words + 1))) AS base_score
FROM text_tokens LEFT JOIN token_counts USING (token), corpus_size GROUP BY ALL
