-- uses: clean_snapshots
WITH numbered AS (SELECT *, TRY_CAST(floor(snapshot_num) AS BIGINT) AS sprint_number FROM clean_snapshots)
SELECT sprint_number, bb_ref_category,
    sum(person_hours) AS total_hours,
    sum(person_hours) / sum(sum(person_hours)) OVER (PARTITION BY sprint_number) AS hours_share,
    count(DISTINCT engagement_id) AS n_engagements
FROM numbered
WHERE sprint_number IS NOT NULL AND bb_ref_category IS NOT NULL
GROUP BY sprint_number, bb_ref_category
