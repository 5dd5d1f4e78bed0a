-- uses: clean_snapshots
SELECT *,
    person_hours / (snapshot_end_date - snapshot_start_date + 1) AS exp_person_hours,
    unnest(generate_series(snapshot_start_date, snapshot_end_date, INTERVAL 1 DAY))::DATE AS work_date
FROM clean_snapshots
