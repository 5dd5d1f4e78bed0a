SELECT sprint_id, sum(time_spent_value) AS total_effort, sum(complexity) AS total_complexity,
    sum(time_spent_value * complexity) / total_effort AS weighted_complexity,
    total_complexity / total_effort AS complexity_density
FROM (SELECT *, CASE WHEN isfinite(complexityvalue) THEN complexityvalue ELSE 0 END AS complexity FROM dev_tasks)
WHERE sprint_id IS NOT NULL AND isfinite(time_spent_value) AND time_spent_value > 0
GROUP BY sprint_id
