SELECT pk_id, exported_at, measure, CASE WHEN isfinite(number) THEN number END AS measure_value
FROM app_features
UNPIVOT INCLUDE NULLS (number FOR measure IN (sprint_num, num_weeks, num_developers, time_spent_value, business_value))
