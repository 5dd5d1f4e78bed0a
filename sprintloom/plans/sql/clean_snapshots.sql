SELECT * EXCLUDE (sub_items, exported_at),
    CASE
        WHEN NOT regexp_matches(snapshot_name, '[sS][pP][rR][iI][nN][tT] ') THEN 0
        ELSE TRY_CAST(regexp_extract(snapshot_name, '[sS][pP][rR][iI][nN][tT] ([0-9]*\.?[0-9]*)', 1) AS DOUBLE)
    END AS snapshot_num
FROM block_snapshots
WHERE snapshot_start_date IS NOT NULL AND snapshot_end_date IS NOT NULL AND isfinite(person_hours) AND person_hours > 0
