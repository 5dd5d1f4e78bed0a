-- uses: triage_score_levels
SELECT * EXCLUDE (is_total) FROM triage_score_levels WHERE month_start IS NOT NULL
