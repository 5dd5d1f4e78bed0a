-- uses: labeled_corpus
WITH written AS (
    SELECT label, unnest(regexp_extract_all(lower(doc_text), '[\pL\pN_][\pL\pN_'']*')) AS raw_word
    FROM labeled_corpus
    WHERE label IS NOT NULL
),
counted AS (SELECT label, regexp_replace(raw_word, '''s$', '') AS word, count(*) AS n FROM written GROUP BY ALL)
SELECT label, word, n AS n_occurrences, n / max(n) OVER (PARTITION BY label) AS weight
FROM counted
ANTI JOIN stop_words USING (word)
WHERE NOT regexp_full_match(word, '[0-9]+')
QUALIFY row_number() OVER (PARTITION BY label ORDER BY n DESC, word) <= 200
