-- uses: engagement_daily_load
WITH peaks AS (SELECT engagement_id, max(load_hours) AS peak_load FROM engagement_daily_load GROUP BY ALL)
SELECT engagement_id, count(*) AS active_days, avg(load_hours) AS mean_load, peak_load,
    min(work_date) FILTER (load_hours >= peak_load * 0.999999) AS peak_date
FROM engagement_daily_load
JOIN peaks USING (engagement_id)
GROUP BY ALL
