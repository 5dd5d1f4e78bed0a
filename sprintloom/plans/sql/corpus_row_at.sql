-- uses: labeled_corpus, prepare_text, tokenize_corpus
SELECT method, (generate_subscripts(tokens, 1) - 1)::INTEGER AS token_index, bbid, unnest(tokens) AS token
FROM (
    SELECT 'rules' AS method, bbid, tokens FROM tokenize_corpus
    UNION ALL
    SELECT 'split', bbid, regexp_extract_all(text_processed, '[^ ]+') FROM prepare_text
)
WHERE bbid = (SELECT bbid FROM labeled_corpus ORDER BY bbid LIMIT 1 OFFSET 5)
