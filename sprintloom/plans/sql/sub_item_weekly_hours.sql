WITH tagged AS (
    SELECT *, unnest(list_distinct(string_split(sub_items, '; '))) AS sub_item
    FROM block_snapshots
    WHERE isfinite(person_hours) AND person_hours > 0
),
spread AS (
    SELECT *, unnest(generate_series(snapshot_start_date, snapshot_end_date, INTERVAL 1 DAY))::DATE AS work_date
    FROM tagged
)
SELECT sub_item, date_trunc('week', work_date)::DATE AS week_start,
    count(*) FILTER (work_date = snapshot_start_date OR isodow(work_date) = 1) AS n_entries,
    sum(person_hours / (snapshot_end_date - snapshot_start_date + 1)) AS tagged_hours
FROM spread
GROUP BY ALL
