-- uses: snapshot_days
SELECT engagement_id, work_date, count(*) AS n_entries, sum(exp_person_hours) AS load_hours
FROM snapshot_days
WHERE engagement_id IS NOT NULL
GROUP BY ALL
