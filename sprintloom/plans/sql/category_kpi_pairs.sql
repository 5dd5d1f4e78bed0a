-- uses: item_days
SELECT dataset, category_name,
    sum(daily_time_spent_hrs) AS total_hours,
    sum(daily_time_spent_hrs * coalesce(item_value, 0)) / nullif(sum(daily_time_spent_hrs), 0) AS weighted_value,
    sum(coalesce(item_value, 0)) / nullif(sum(daily_time_spent_hrs), 0) AS value_density
FROM item_days
WHERE category_name IS NOT NULL
GROUP BY ALL
