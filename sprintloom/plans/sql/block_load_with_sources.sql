-- uses: snapshot_days
SELECT bbid, work_date, load_hours, exported_at, snapshot_id, snapshot_start_date, snapshot_end_date,
    CASE WHEN isfinite(person_hours) THEN person_hours END AS person_hours
FROM (SELECT bbid, work_date, sum(exp_person_hours) AS load_hours FROM snapshot_days GROUP BY ALL)
JOIN block_snapshots USING (bbid)
