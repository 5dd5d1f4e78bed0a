-- uses: allocated_items
SELECT dataset, sprint_id, count(*) AS n_items,
    min(num_developers) AS min_developers, max(num_developers) AS max_developers,
    sum(total_time_spent_hrs) AS allocated_hours,
    sum(CASE WHEN start_date <= end_date THEN 0 ELSE total_time_spent_hrs END) AS undated_hours
FROM allocated_items
GROUP BY ALL
