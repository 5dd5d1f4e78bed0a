SELECT bbid, exported_at,
    unnest(generate_series(snapshot_start_date, snapshot_end_date, INTERVAL 1 DAY))::DATE AS work_date,
    (snapshot_end_date - snapshot_start_date + 1)::INTEGER AS n_days,
    CASE WHEN isfinite(person_hours) THEN person_hours / n_days END AS daily_hours
FROM block_snapshots
WHERE person_hours IS DISTINCT FROM 0
