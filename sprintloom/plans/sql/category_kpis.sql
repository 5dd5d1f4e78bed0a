-- uses: category_kpi_pairs
SELECT dataset, 'weighted_mean' AS metric, category_name, total_hours, weighted_value AS kpi_value
FROM category_kpi_pairs
UNION ALL
SELECT dataset, 'density', category_name, total_hours, value_density
FROM category_kpi_pairs
