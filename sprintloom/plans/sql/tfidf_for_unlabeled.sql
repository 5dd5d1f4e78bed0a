-- uses: labeled_corpus, document_terms
WITH terms AS (SELECT * FROM document_terms JOIN labeled_corpus USING (bbid) WHERE experiment = 'tfidf'),
kept AS (
    SELECT term, ln((1 + (SELECT count(label) FROM labeled_corpus)) / (1 + count(*))) + 1 AS idf
    FROM terms
    WHERE label IS NOT NULL
    GROUP BY term
    ORDER BY sum(term_count) DESC, term
    LIMIT 30
),
vocabulary AS (SELECT *, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index FROM kept)
SELECT bbid, term_index, term, idf,
    term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY bbid)) AS weight
FROM terms
JOIN vocabulary USING (term)
WHERE label IS NULL
