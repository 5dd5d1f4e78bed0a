-- uses: triage_score_levels
SELECT tn, fp, fn, tp,
    round_even(accuracy, 4) AS accuracy, round_even("precision", 4) AS "precision",
    round_even(recall, 4) AS recall, round_even(f1, 4) AS f1, round_even(auc, 4) AS auc
FROM triage_score_levels
WHERE is_total
