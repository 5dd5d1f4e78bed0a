SELECT engagement_id, count(*) AS n_rows, count(*) FILTER (recency = 1) AS n_latest,
    sum(person_hours) AS booked_hours, coalesce(sum(person_hours) FILTER (recency = 1), 0) AS latest_hours,
    booked_hours / nullif(latest_hours, 0) AS inflation
FROM (SELECT *, row_number() OVER (PARTITION BY bbid ORDER BY exported_at DESC) AS recency FROM block_snapshots)
WHERE snapshot_start_date IS NOT NULL AND snapshot_end_date IS NOT NULL AND isfinite(person_hours) AND person_hours > 0
GROUP BY engagement_id
