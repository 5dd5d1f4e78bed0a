-- uses: document_terms
WITH kept AS (
    SELECT experiment, term, sum(term_count)::BIGINT AS n_occurrences, count(*) AS n_documents
    FROM document_terms
    GROUP BY experiment, term
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY sum(term_count) DESC, term) <= 30
)
SELECT experiment, term, (row_number() OVER (PARTITION BY experiment ORDER BY term) - 1)::INTEGER AS term_index,
    n_occurrences, n_documents
FROM kept
