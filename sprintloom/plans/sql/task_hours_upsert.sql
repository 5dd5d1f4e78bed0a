SELECT pk_id, exported_at, sprint_id, num_developers, time_spent_value,
    sum(time_spent_value) OVER (PARTITION BY sprint_id) AS total_time_spent_value,
    time_spent_value / total_time_spent_value * 40 * num_developers AS total_time_spent_hrs
FROM (SELECT * FROM dev_tasks QUALIFY row_number() OVER (PARTITION BY pk_id ORDER BY exported_at DESC) = 1)
WHERE isfinite(time_spent_value) AND time_spent_value > 0
    AND sprint_id IS NOT NULL AND isfinite(sprint_num) AND isfinite(num_weeks) AND isfinite(num_developers)
