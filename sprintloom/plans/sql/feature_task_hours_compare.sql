-- uses: allocated_items
SELECT sprint_id, category_name,
    count(*) FILTER (dataset = 'features') AS n_features,
    count(*) FILTER (dataset = 'tasks') AS n_tasks,
    sum(total_time_spent_hrs) FILTER (dataset = 'features') AS feature_hours,
    sum(total_time_spent_hrs) FILTER (dataset = 'tasks') AS task_hours
FROM allocated_items
WHERE category_name IS NOT NULL
GROUP BY ALL
