-- uses: allocated_items
SELECT *,
    total_time_spent_hrs / (end_date - start_date + 1) AS daily_time_spent_hrs,
    unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS work_date
FROM allocated_items
WHERE total_time_spent_hrs <> 0
