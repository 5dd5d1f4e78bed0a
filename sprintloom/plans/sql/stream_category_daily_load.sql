WITH latest AS (
    SELECT * FROM block_snapshots QUALIFY row_number() OVER (PARTITION BY bbid ORDER BY exported_at DESC) = 1
),
spread AS (
    SELECT bb_ref_category, person_hours / (snapshot_end_date - snapshot_start_date + 1) AS daily_hours,
        unnest(generate_series(snapshot_start_date, snapshot_end_date, INTERVAL 1 DAY))::DATE AS work_date
    FROM latest
    WHERE bb_ref_category IS NOT NULL AND isfinite(person_hours) AND person_hours > 0
)
SELECT bb_ref_category, work_date, count(*) AS n_blocks, sum(daily_hours) AS load_hours
FROM spread
GROUP BY ALL
