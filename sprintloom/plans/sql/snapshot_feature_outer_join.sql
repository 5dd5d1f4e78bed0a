SELECT coalesce(bbid, pk_id) AS block_id,
    snapshot_id, CASE WHEN isfinite(person_hours) THEN person_hours END AS person_hours,
    b.exported_at AS exported_at_x,
    sprint_id, CASE WHEN isfinite(business_value) THEN business_value END AS business_value,
    f.exported_at AS exported_at_y
FROM block_snapshots AS b
FULL JOIN app_features AS f ON bbid = pk_id
