-- uses: snapshot_daily_hours
WITH months AS (
    SELECT engagement_id_x AS engagement_id, solution_id, date_trunc('month', work_date)::DATE AS month_start,
        sum(exp_person_hours) AS month_hours, count(DISTINCT bbid) AS n_blocks
    FROM snapshot_daily_hours
    WHERE engagement_id_x IS NOT NULL AND solution_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(month_hours) OVER (PARTITION BY engagement_id, solution_id ORDER BY month_start) AS hours_to_date
FROM months
