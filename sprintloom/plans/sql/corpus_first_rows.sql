-- uses: labeled_corpus, prepare_text
SELECT (row_number() OVER (ORDER BY bbid) - 1)::INTEGER AS row_index, c.*, text_processed
FROM labeled_corpus AS c
JOIN prepare_text USING (bbid)
QUALIFY row_index < 10
