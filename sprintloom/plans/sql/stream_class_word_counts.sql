-- uses: labeled_corpus, word_uses
SELECT CASE label WHEN 1 THEN 'followup' WHEN 0 THEN 'non_followup' ELSE 'unlabeled' END AS class_name,
    word, count(*) AS n_occurrences
FROM labeled_corpus
JOIN word_uses USING (bbid)
GROUP BY ALL
