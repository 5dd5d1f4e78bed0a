-- uses: document_terms, fit_vocabulary
SELECT bbid, term_index, term, term_count
FROM document_terms
JOIN fit_vocabulary USING (experiment, term)
WHERE experiment = 'counts'
