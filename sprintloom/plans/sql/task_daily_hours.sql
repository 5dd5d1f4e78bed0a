-- uses: item_days
SELECT * EXCLUDE (dataset) RENAME (item_value AS complexityvalue) FROM item_days WHERE dataset = 'tasks'
