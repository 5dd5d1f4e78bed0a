-- uses: labeled_corpus, document_terms, fit_vocabulary
WITH weighted AS (
    SELECT *, term_count * (ln((1 + (SELECT count(*) FROM labeled_corpus)) / (1 + n_documents)) + 1) AS raw
    FROM document_terms
    JOIN fit_vocabulary USING (experiment, term)
    WHERE experiment = 'tfidf'
)
SELECT bbid, term_index, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY bbid)) AS weight
FROM weighted
