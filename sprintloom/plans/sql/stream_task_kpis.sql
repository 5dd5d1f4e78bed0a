-- uses: category_kpi_pairs
SELECT * EXCLUDE (dataset) FROM category_kpi_pairs WHERE dataset = 'tasks'
