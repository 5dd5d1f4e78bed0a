WITH items AS (
    SELECT 'features' AS dataset, * EXCLUDE (exported_at) RENAME (business_value AS item_value) FROM app_features
    UNION ALL
    SELECT 'tasks', * EXCLUDE (exported_at) FROM dev_tasks
)
SELECT * REPLACE (CASE WHEN isfinite(item_value) THEN item_value END AS item_value),
    sum(time_spent_value) OVER (PARTITION BY dataset, sprint_id) AS total_time_spent_value,
    time_spent_value / total_time_spent_value * 40 * num_developers AS total_time_spent_hrs
FROM items
WHERE isfinite(time_spent_value) AND time_spent_value > 0
    AND sprint_id IS NOT NULL AND isfinite(sprint_num) AND isfinite(num_weeks) AND isfinite(num_developers)
