SELECT b.engagement_id,
    CASE
        WHEN person_hours IS NULL OR NOT isfinite(person_hours) THEN 'missing_hours'
        WHEN snapshot_start_date IS NULL OR snapshot_end_date IS NULL THEN 'missing_date'
        WHEN person_hours <= 0 THEN 'not_positive'
        WHEN snapshot_end_date < snapshot_start_date THEN 'reversed_dates'
        WHEN pkid IS NULL THEN 'unknown_sprint'
        ELSE 'exported'
    END AS outcome,
    count(*) AS n_rows,
    coalesce(sum(person_hours) FILTER (isfinite(person_hours) AND person_hours > 0), 0) AS positive_hours
FROM block_snapshots AS b
LEFT JOIN sprints ON snapshot_id = pkid
GROUP BY ALL
