-- uses: tokenize_corpus
SELECT term, count(*) AS n_occurrences, count(DISTINCT bbid) AS n_documents
FROM (SELECT bbid, unnest(tokens) AS term FROM tokenize_corpus)
GROUP BY ALL
