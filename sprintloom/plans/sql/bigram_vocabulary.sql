-- uses: tokenize_corpus
WITH terms AS (
    SELECT unnest(tokens) AS term, 1 AS n_tokens FROM tokenize_corpus
    UNION ALL
    SELECT unnest([tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]), 2 FROM tokenize_corpus
),
kept AS (SELECT *, count(*) AS n_occurrences FROM terms GROUP BY ALL ORDER BY n_occurrences DESC, term LIMIT 2000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, n_tokens, n_occurrences
FROM kept
