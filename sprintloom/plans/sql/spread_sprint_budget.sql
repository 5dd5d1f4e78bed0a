SELECT pkid, unnest(steps) AS step_at, len(steps)::INTEGER AS n_days, budget_hours / len(steps) AS daily_budget
FROM (SELECT *, generate_series(opened_at, closed_at, INTERVAL 24 HOUR) AS steps FROM sprints)
WHERE isfinite(budget_hours) AND budget_hours > 0
