SELECT bb_ref_category, bb_ref_name,
    min(snapshot_start_date) AS first_start, max(snapshot_end_date) AS last_end, count(DISTINCT bbid) AS n_blocks
FROM block_snapshots
GROUP BY ALL
