-- uses: normalize_text
SELECT bbid, list_filter(all_words, lambda w: NOT list_contains(stops, w)) AS words, len(words)::INTEGER AS n_words
FROM (
    SELECT bbid, regexp_extract_all(normalized_text, '[^\x09-\x0D\x1C-\x20]+') AS all_words,
        (SELECT coalesce(list(word), []) FROM stop_words) AS stops
    FROM normalize_text
)
