-- uses: labeled_corpus, count_vectors, tfidf_vectors
SELECT experiment,
    (SELECT count(*) FROM labeled_corpus) AS n_rows, (SELECT count(label) FROM labeled_corpus) AS n_labeled,
    n_columns::INTEGER AS n_columns, n_nonzero
FROM (
    SELECT 'counts' AS experiment, count(DISTINCT term) AS n_columns, count(*) AS n_nonzero FROM count_vectors
    UNION ALL
    SELECT 'tfidf', count(DISTINCT term), count(*) FROM tfidf_vectors
)
