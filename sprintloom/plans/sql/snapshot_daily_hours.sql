-- uses: snapshot_days
SELECT d.* RENAME (engagement_id AS engagement_id_x),
    s.engagement_id AS engagement_id_y, team, health, planned_points,
    CASE WHEN isfinite(budget_hours) THEN budget_hours END AS budget_hours, opened_at, closed_at
FROM snapshot_days AS d
JOIN sprints AS s ON snapshot_id = pkid
