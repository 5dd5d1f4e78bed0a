-- The scores per month and, where is_total is set, over all rows.
WITH counts AS (
    SELECT grouping(month_start) = 1 AS is_total, month_start,
        count(*) FILTER (followup = 0 AND triage = 0) AS tn, count(*) FILTER (followup = 0 AND triage = 1) AS fp,
        count(*) FILTER (followup = 1 AND triage = 0) AS fn, count(*) FILTER (followup = 1 AND triage = 1) AS tp
    FROM (SELECT *, date_trunc('month', submitted_at)::DATE AS month_start FROM feature_requests)
    WHERE followup IN (0, 1) AND triage IN (0, 1)
    GROUP BY ROLLUP (month_start)
)
SELECT *,
    (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
FROM counts
