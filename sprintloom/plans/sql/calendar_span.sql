WITH calendar AS (
    SELECT unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY))::DATE AS work_date FROM dev_tasks
)
SELECT work_date,
    count(*) FILTER (start_date = work_date) AS n_starting,
    count(*) FILTER (end_date = work_date) AS n_ending,
    count(pk_id) AS n_open
FROM calendar
LEFT JOIN dev_tasks ON work_date BETWEEN start_date AND end_date
GROUP BY ALL
