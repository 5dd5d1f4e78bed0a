-- uses: remove_stop_words
SELECT bbid, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM remove_stop_words
