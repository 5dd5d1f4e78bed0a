-- uses: snapshot_days
WITH bounds AS (SELECT min(snapshot_start_date) AS first_day, max(snapshot_end_date) AS last_day FROM block_snapshots),
grid AS (
    SELECT bb_ref_category,
        unnest((SELECT generate_series(first_day, last_day, INTERVAL 1 DAY) FROM bounds))::DATE AS work_date
    FROM (SELECT DISTINCT bb_ref_category FROM block_snapshots WHERE bb_ref_category IS NOT NULL)
)
SELECT bb_ref_category, work_date, coalesce(sum(exp_person_hours), 0) AS load_hours
FROM grid
LEFT JOIN snapshot_days USING (bb_ref_category, work_date)
GROUP BY ALL
