-- uses: word_uses
SELECT bb_ref_category,
    (row_number() OVER (PARTITION BY bb_ref_category ORDER BY count(*) DESC, word))::INTEGER AS word_rank,
    word, count(*) AS n_occurrences
FROM word_uses
JOIN (SELECT DISTINCT bbid, bb_ref_category FROM block_snapshots WHERE bb_ref_category IS NOT NULL) USING (bbid)
GROUP BY bb_ref_category, word
QUALIFY word_rank <= 20
