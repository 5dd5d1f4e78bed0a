WITH parsed AS (
    SELECT pkid, engagement_id, TRY_CAST(regexp_extract(
        planned_points, '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
    ) AS DOUBLE) AS number
    FROM sprints
),
totalled AS (
    SELECT pkid, engagement_id, CASE WHEN isfinite(number) THEN number END AS points,
        CASE WHEN engagement_id IS NOT NULL THEN coalesce(sum(points) OVER (PARTITION BY engagement_id), 0)
        END AS engagement_points
    FROM parsed
)
SELECT *, points / nullif(engagement_points, 0) AS points_share
FROM totalled
