-- uses: tokenize_corpus, stem_uses
SELECT experiment, bbid, term, count(*) AS term_count
FROM (
    SELECT 'counts' AS experiment, bbid, unnest(tokens) AS term FROM tokenize_corpus
    UNION ALL
    SELECT 'tfidf', bbid, stem FROM stem_uses
)
GROUP BY ALL
