-- uses: clean_snapshots
SELECT bbid, exported_at, snapshot_id, snapshot_num, team,
    unnest(generate_series(snapshot_start_date, snapshot_end_date, INTERVAL 1 DAY))::DATE AS work_date,
    person_hours / (snapshot_end_date - snapshot_start_date + 1) AS exp_person_hours
FROM block_snapshots
JOIN sprints ON snapshot_id = pkid
LEFT JOIN (SELECT DISTINCT snapshot_name, snapshot_num FROM clean_snapshots) USING (snapshot_name)
WHERE isfinite(person_hours) AND person_hours > 0
