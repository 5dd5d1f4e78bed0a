-- uses: clean_snapshots, labeled_corpus
SELECT bb_ref_category,
    count(DISTINCT bbid) AS n_blocks, count(DISTINCT bbid) FILTER (label = 1) AS n_followup,
    n_followup / n_blocks AS followup_rate,
    sum(person_hours) AS total_hours, sum(person_hours * label) AS followup_hours
FROM clean_snapshots
JOIN labeled_corpus USING (bbid)
WHERE bb_ref_category IS NOT NULL AND label IS NOT NULL
GROUP BY bb_ref_category
