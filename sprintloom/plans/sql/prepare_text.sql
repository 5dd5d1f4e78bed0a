-- uses: labeled_corpus, stem_uses
SELECT bbid, label, coalesce(string_agg(stem, ' ' ORDER BY place), '') AS text_processed
FROM labeled_corpus
LEFT JOIN stem_uses USING (bbid)
GROUP BY ALL
